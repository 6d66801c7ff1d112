"""Tests for ratings, cohorts, topics and index diagnosis on synthetic questions and replies."""

import random

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.jobs import answer_quality
from modelkeel.operators.judging import diagnosis, ratings
from modelkeel.operators.judging.topics import with_topics
from tests.support import assert_rows, read_json_lines, write_standard_table

THEMES = (
    "invoice refund charge billing receipt".split(),
    "password login account locked reset".split(),
    "parcel delivery courier tracking delayed".split(),
)


def judged_answers():
    """Yield answers for two indexes with equal failure rates; only ``stale`` has poor retrieval."""
    rng = random.Random(0)
    for i in range(1000):
        index_id = ("stale", "sound")[i % 2]
        is_bad = rng.random() < 0.55
        words = [*rng.sample(rng.choice(THEMES), 3), rng.choice(["my", "the"])]
        score = rng.choice([1, 2] if is_bad and index_id == "stale" else [4, 5])
        replies = {
            "groundedness": "Rating: 2" if is_bad else "5 stars",
            "relevance": "1" if is_bad else "5",
            "fluency": rng.choice(["5", "4", "10", "no idea", None]),
            "retrieval": f"I read 3 documents.\n# Result\n{score}",
        }
        answer = {"trace_id": f"t{i}", "index_id": index_id, "replies": replies}
        yield from [answer | {"question": " ".join(words).capitalize() + "?"}] * (
            1 + (i < 9)
        )
    yield {"trace_id": "blank"}
    yield {
        "trace_id": "odd",
        "index_id": "tiny",
        "question": "?",
        "replies": {"groundedness": "1"},
    }


@pytest.mark.parametrize("name", ["sample_for_judging", "problem_cohorts"])
def test_sampling_does_not_depend_on_row_order(checked_query, name):
    answers = list(judged_answers())
    samples = [
        checked_query(name, judged_answers=rows) for rows in (answers, answers[::-1])
    ]
    assert sorted(map(str, samples[0])) == sorted(map(str, samples[1]))


def test_topics_match_ground_truth_themes(checked_query):
    rows = checked_query("question_topics", judged_answers=list(judged_answers()))
    names = {row["topic"] for row in rows if row["index_id"] == "stale"}
    assert [any(set(name.split()) <= set(t) for t in THEMES) for name in names] == [
        True
    ] * 3


def test_small_clusters_are_merged_into_a_second_topic(frame):
    questions = ["a b"] * 70 + ["c d"] * 12 + ["e f"] * 10 + ["g h"] * 8
    topics = with_topics(
        frame("question string", questions).withColumn("g", F.lit(1)), ["g"]
    )
    assert_rows(
        topics.groupBy("topic").count(), [("a b", 70), ("c d e", 22), ("disparate", 8)]
    )


def test_words_contribute_to_topic_assignment_at_any_distance_from_a_seed(frame):
    common = [f"core w{n}" for n in range(400)] * 20
    chain = ["core step0", *(f"step{n} step{n + 1}" for n in range(4))]
    disconnected = [f"{a}{n} {b}{n}" for n in range(900) for a, b in ("xy", "yz")]
    questions = frame("question string", common + chain + disconnected).withColumn(
        "g", F.lit(1)
    )
    topics = dict(with_topics(questions, ["g"]).select("question", "topic").collect())
    assert {topics[question] for question in chain} == {topics[common[0]]}
    assert len(set(topics.values()) - {"disparate"}) == 2
    assert all(topics[f"x{n} y{n}"] == topics[f"y{n} z{n}"] for n in range(900))


def test_analyzer_flags_only_the_index_with_poor_retrieval(checked_query):
    (action,) = checked_query(
        "index_action_analyzer", judged_answers=list(judged_answers())
    )
    assert action["index_id"] == "stale" and action["topic"]
    assert action["violated_metrics"] == ["groundedness", "relevance"]


def test_analyzer_can_cluster_questions_by_embedding(spark, tmp_path, output):
    def embedder(texts):
        return [
            [sum(word in text.lower() for word in theme) for theme in themes]
            for text in texts
        ]

    themes = list(THEMES)
    write_standard_table(tmp_path, "judged_answers", list(judged_answers()))
    judged_df = spark.read.parquet(f"{tmp_path}/judged_answers.parquet").distinct()
    (action,) = answer_quality.analyze_index_actions(
        judged_df, output, embedder=embedder
    ).collect()
    assert action.index_id == "stale" and set(action.topic.split()[1:]) in map(
        set, THEMES
    )


def test_detector_writes_evidence_only_for_kept_actions(spark, tmp_path, output):
    write_standard_table(tmp_path, "judged_answers", list(judged_answers()))
    judged_df = spark.read.parquet(f"{tmp_path}/judged_answers.parquet").distinct()
    actions = answer_quality.detect_index_actions(judged_df, output)
    expected = [("stale", "groundedness", True), ("stale", "relevance", False)]
    assert_rows(actions.select("index_id", "metric", "kept"), expected)
    (summary,) = read_json_lines(f"{output}/summary")
    evidence = [line["evidence"] for line in read_json_lines(f"{output}/actions")]
    assert (evidence.count("bad"), evidence.count("good")) == (summary["low_rows"], 20)


def test_parse_rating_uses_only_the_first_number(frame):
    cases = [
        ("4.5", 4),
        ("03", 3),
        ("10, or 2", None),
        ("0", None),
        ("９ 2", 2),
        ("9" * 30, None),
    ]
    replies = frame("reply string", [reply for reply, _ in cases])
    assert_rows(replies.withColumn("rating", ratings.parse_rating("reply")), cases)


def test_cohort_statistics_match_hand_computed_values(frame):
    counts = frame(
        "name string, score int, good int, bad int",
        [("apart", 1, 0, 2), ("apart", 2, 0, 2), ("apart", 4, 2, 0), ("apart", 5, 2, 0)]
        + [("tied", 3, 2, 2), ("one-sided", 3, 2, 0)],
    )
    stats = diagnosis.compare_cohorts(counts, ["name"]).select(
        "name",
        "student_t",
        "welch_t",
        "fisher_p_value",
        "u_statistic",
        F.round("p_value", 4),
    )
    t = 3 * 6**0.5
    assert_rows(
        stats, [("apart", t, t, 2 / 70, 16, 0.0180), ("tied", None, None, 1, 2, 1)]
    )


def test_rerun_judges_only_new_answers(spark, frame, output):
    schema = "trace_id string, answer string, context string"
    metrics = ["groundedness"]
    initial_df = frame(schema, [("a", "yes", "text")])
    answer_quality.judge_answers(initial_df, output, lambda metric, case: "2", metrics)
    combined_df = initial_df.union(frame(schema, [("b", "no", None)]))
    judged_df = answer_quality.judge_answers(
        combined_df, output, lambda metric, case: "unsure", metrics
    )
    summary = answer_quality.monitor_answer_quality(judged_df, output, metrics)
    assert_rows(summary.select("answers", "rated", "breached"), [(2, 1, True)])
    assert [line["trace_id"] for line in read_json_lines(f"{output}/violations")] == [
        "a"
    ]
    ratings_df = spark.read.parquet(f"{output}/ratings")
    assert_rows(ratings_df.select("trace_id", "rating"), [("a", 2), ("b", -1)])
    with pytest.raises(InvalidInputError, match="ground_truth"):
        answer_quality.monitor_answer_quality(judged_df, output, ["similarity"])


@pytest.mark.parametrize(("long_words", "short_words"), [(150, 40), (1500, 100)])
def test_long_questions_do_not_dominate_topic_assignment(
    frame, long_words, short_words
):
    rng = random.Random(0)
    themes = [("long", long_words, 60, 180), ("short", short_words, 5, 120)]
    questions = [
        (
            theme,
            1,
            "What "
            + " ".join(f"{theme}{n}" for n in rng.sample(range(vocab_size), length)),
        )
        for theme, vocab_size, length, count in themes
        for _ in range(count)
    ]
    topics = with_topics(
        frame("theme string, g int, question string", questions), ["g"]
    )
    assigned_df = topics.filter("topic != 'disparate'")
    sizes = dict(assigned_df.groupBy("theme").count().collect())
    assert sizes["long"] > 160 and sizes["short"] > 110
    themes_per_topic = assigned_df.groupBy("topic").agg(
        F.count_distinct("theme").alias("themes")
    )
    assert themes_per_topic.filter("themes > 1").isEmpty()


def test_merge_findings_keeps_ties_and_lists_groups(frame):
    rows = [("a", None, 1.0), ("a", "x", 0.99), ("b", "y", 0.99), ("b", "z", 0.96)]
    findings = frame("metric string, topic string, confidence double", rows)
    findings = findings.withColumn("index_id", F.lit("i"))
    merged = diagnosis.merge_findings(findings).first()
    assert (merged.confidence, merged.leading_groups) == (0.99, ["a/x", "b/y"])
    assert (merged.bad_groups, merged.good_groups) == (
        ["a", "a/x", "b/y", "b/z"],
        ["a", "b"],
    )


def test_rerun_retries_only_missing_judge_replies(frame, output):
    answers = frame("question string, answer string", [("q", "first"), ("q", "second")])
    for judge in (
        lambda _, case: "4" if case["answer"] == "first" else None,
        lambda *_: "2",
    ):
        judged_df = answer_quality.judge_answers(answers, output, judge, ["fluency"])
    assert_rows(
        judged_df.select("answer", "replies.fluency"), [("first", "4"), ("second", "2")]
    )
