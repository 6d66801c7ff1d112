"""Tests for model metrics and insights, using small tables with known results.

All chat turns are synthetic.
"""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError
from modelkeel.jobs.evaluation import evaluate_classifier
from modelkeel.operators.evaluation import classification, regression, text
from modelkeel.operators.evaluation.detection import detection_scores
from modelkeel.operators.evaluation.tasks import task_metrics
from modelkeel.operators.insights import cohorts
from modelkeel.operators.insights.causes import best_treatments, policy_tree
from modelkeel.operators.insights.error_tree import error_tree
from modelkeel.operators.monitoring.features import Features
from modelkeel.stand_ins import credit_rules
from tests.support import assert_rows, recorded_plans, make_topic_vectors


@pytest.mark.parametrize("topics", [1, 5])
def test_clustering_and_embedding_probe_recover_synthetic_topics(checked_query, topics):
    vectors = make_topic_vectors("passage", 450, topics)
    assert (
        checked_query("clustering_quality", eval_vectors=vectors)[0]["v_measure"] > 0.95
    )
    assert checked_query("embedding_probe")[0]["accuracy"] > 0.95


def test_frechet_distance_of_shifted_copy_equals_squared_shift(checked_query):
    real = [row | {"corpus": "real"} for row in make_topic_vectors("image", 20, 2)]
    generated = [row | {"corpus": "copy"} for row in real] + [
        real[0] | {"corpus": "single"}
    ]
    for row in real[:20]:
        generated.append(
            row | {"corpus": "moved", "embedding": [x + 0.5 for x in row["embedding"]]}
        )
    rows = checked_query("frechet_distance", eval_vectors=real + generated)
    expected = {
        "copy": pytest.approx(0, abs=1e-9),
        "moved": pytest.approx(8),
        "single": None,
    }
    assert {row["corpus"]: row["distance"] for row in rows} == expected


def test_rouge_does_not_truncate_long_texts(checked_query):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdE", k=length)) for length in (0, 1, 2, 70, 900)]
    records = [
        {"record_id": i, "task": "summary", "answers": [None, t[::-1], "b, a!"]}
        for i, t in enumerate(texts)
    ]
    results = [
        {
            "result_id": i,
            "record_id": i,
            "status": "success",
            "response": json.dumps({"output": t}),
        }
        for i, t in enumerate(texts)
    ]
    assert (
        len(
            checked_query(
                "rouge_scores", bench_records=records, scoring_results=results
            )
        )
        == 5
    )


def test_error_tree_isolates_misclassified_cohort(checked_query):
    rng, rows = random.Random(0), []
    for i in range(1200):
        income = rng.choice([None, math.nan, -math.inf, *range(10, 100, 10)])
        channel = rng.choice(["it's", "back\\slash", "web", None])
        is_misclassified = (
            channel in ("it's", None) and income is not None and income <= 30
        )
        outcome = {"label": "a", "prediction": "b" if is_misclassified else "a"}
        rows.append(
            {"inference_id": str(i), "income": income, "channel": channel} | outcome
        )
    nodes = checked_query("error_tree", production_rows=rows + rows[:50])
    assert sorted(node["error_rate"] for node in nodes if node["is_leaf"]) == [0, 0, 1]


def test_treatment_effect_is_adjusted_for_confounding(checked_query):
    rng, customers = random.Random(0), []
    for segment in ["pays"] * 400 + ["futile"] * 400 + ["tiny"] * 12 + [None]:
        income = rng.uniform(0, 1e5)
        offer = rng.random() < income / 1e5
        customer = {
            "segment": segment,
            "age": 30,
            "income": income,
            "debt_ratio": rng.choice([rng.random()] * 20 + [math.nan]),
            "is_member": rng.random() < 0.5,
            "offer": offer,
            "spend": income / 500 + 9 * (offer and segment == "pays") + rng.gauss(0, 2),
        }
        customers.append(customer)
    rows = checked_query("treatment_effects", baseline_rows=customers)
    effects = {row["segment"]: row["effect"] for row in rows}
    assert effects == pytest.approx({"pays": 9, "futile": 0, "tiny": None}, abs=0.75)


def test_predicted_box_does_not_fall_back_to_second_best_match(frame):
    schema = "box_id int, top_x double, bottom_x double, score double"
    constants = {"image_path": "i", "label": "cart", "top_y": 0.0, "bottom_y": 1.0}
    truth_df, predicted_df = (
        frame(schema, boxes).withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        for boxes in (
            [
                (1, 0.0, 0.4, None),
                (2, 0.1, 0.5, None),
                (3, 0.8, 1.0, None),
                (4, 0.9, 0.1, None),
            ],
            [
                (5, 0.0, 0.4, 0.9),
                (6, 0.02, 0.42, 0.8),
                (7, 0.9, 1.0, 0.7),
                (8, 0.1, 0.5, math.nan),
            ],
        )
    )
    assert_rows(
        detection_scores(truth_df, predicted_df),
        [("cart", 3, 3, 2, 2 / 3, 2 / 3, 5 / 9, 5 / 9)],
    )


def test_threshold_is_inclusive_and_roc_auc_is_null_for_single_class(frame):
    scores_df = frame("score double", [n / 100 for n in range(101)])
    curves_df = classification.probability_curves(
        scores_df, F.lit(True), "score", step=1
    )
    assert_rows(
        curves_df.selectExpr("threshold_pct + tp", "roc_auc").distinct(), [(101, None)]
    )


def test_custom_metrics_accept_aggregates_and_functions(frame):
    df = frame(
        "g string, actual double, predicted double", [(None, 1, p) for p in (2, 3, 9)]
    )
    custom_metrics = {
        "worst": F.max("predicted"),
        "middle": regression.median_absolute_error,
    }
    scores_df = regression.regression_scores(df, ["g"], custom_metrics)
    assert_rows(
        scores_df.select("g", "r2", "worst", "middle"), [(None, None, 9.0, 2.0)]
    )
    with pytest.raises(InvalidInputError, match="clash"):
        regression.regression_scores(df, custom={"MAE": F.max("predicted")})


@pytest.mark.parametrize(
    "kind, answers",
    [("string", "yes"), ("struct<text: array<string>>", {"text": ["no", "Yes."]})],
)
def test_qa_scores_accept_multiple_answer_schemas(frame, kind, answers):
    df = frame(f"prediction string, answers {kind}", [("yes", answers), ("yes", None)])
    assert_rows(text.qa_scores(df, []), [(1, 1.0, 1.0)])


def test_chat_model_receives_latest_turns_in_order_without_ground_truth(frame):
    messages = ["one", "two", "three", "two three", "later"]
    turns_df = frame(
        "conv_id int, turn int, role string, text string",
        [
            (1, turn, ("user", "assistant")[turn % 2], msg)
            for turn, msg in enumerate(messages)
        ],
    )
    model = text.make_chat_model(
        lambda history: " ".join(turn["text"] for turn in history), context_turns=2
    )
    assert_rows(text.chat_scores(turns_df, model), [(1, 3, 3, True, 1.0)])


def test_evaluate_classifier_requires_feature_columns_and_complete_rows(frame, output):
    df = frame(
        "id int, income double, label string", [(1, math.nan, "a"), (2, 1.0, "")]
    )
    for feature, error in (("income", NoDataError), ("debt_ratio", InvalidInputError)):
        with pytest.raises(error):
            evaluate_classifier(
                df, output, credit_rules, Features([feature]), "label", "id"
            )


def test_empty_cohort_is_reported_and_fails_targets(spark):
    metrics = {"mean": F.avg("id")}
    cohort_filters = {"low": F.col("id") < 2, "none": F.lit(None).cast("boolean")}
    scorecard_df = cohorts.scorecard(
        spark.range(4), cohort_filters, metrics, {"mean": "<.6"}
    )
    assert_rows(
        scorecard_df, [("low", 2, 0.5, 0.5, True), ("none", 0, 0.0, None, False)]
    )
    for targets in ({"mean": "about 1"}, {"mean": ">= 1 OR true"}, {"median": ">= 1"}):
        with pytest.raises(InvalidInputError):
            cohorts.scorecard(spark.range(4), cohort_filters, metrics, targets)


@pytest.mark.parametrize(
    "task, kind, rows, metric, value",
    [
        (
            "classification",
            "int",
            [(1, 1), (0, 0), (0, 1)],
            "matthews_correlation",
            0.5,
        ),
        ("multilabel", "array<int>", [([1, 2], [2, 1]), ([1], [])], "accuracy", 0.5),
        (
            "regression",
            "string",
            [("1", "9"), ("2", "4"), ("3", "1"), ("x", "1")],
            "spearman",
            -1,
        ),
        (
            "question-answering",
            "string",
            [("The sky.", "sky"), ("sea", None)],
            "exact_match",
            0.5,
        ),
        ("summarization", "string", [("a b c d", "b a c d")], "rouge_l", 0.75),
        ("translation", "string", [("a b c d", "a b c x")], "bleu_1", 0.75),
        (
            "entity-tagging",
            "array<string>",
            [(["B-X", "B-X"], ["B-X", "O"])],
            "recall",
            0.5,
        ),
    ],
)
def test_task_metrics_match_expected_values_and_skip_unlabelled_rows(
    frame, task, kind, rows, metric, value
):
    df = frame(f"truth {kind}, guess {kind}", [*rows, (None, rows[0][1])])
    assert_rows(
        task_metrics(df, task, "truth", "guess").select(metric).distinct(), [(value,)]
    )


def test_best_treatment_per_segment_maximizes_net_gain_or_is_none(spark):
    df = spark.range(300).selectExpr(
        "id DIV 100 AS segment",
        "id % 2 = 0 AS call",
        "id % 6 < 3 AS gift",
        "array(5, 5, 0)[segment] * int(call) + array(6, 9, 2)[segment] * int(gift) AS spend",
    )
    best_df = best_treatments(df, {"call": 1, "gift": 3}, "spend", [], ["segment"])
    expected = [
        (0, 100, 5, 6, "call", 4),
        (1, 100, 5, 9, "gift", 6),
        (2, 100, 0, 2, "none", 0),
    ]
    assert_rows(best_df, expected)


def test_policy_tree_treats_profitable_segments_and_uses_pooled_effect_for_small_ones(
    spark,
):
    df = spark.range(304).selectExpr(
        "array('a', 'b', 'c', 'tiny')[id DIV 100] AS segment",
        "id % 2 = 0 AS call",
        "array(8, 0, 12, 0)[id DIV 100] * int(call) AS spend",
    )
    leaves_df = policy_tree(df, "call", "spend", [], ["segment"], cost=5)
    treated_leaf_effect = (100 * 8 + 100 * 12 + 4 * 1000 / 152) / 204
    expected = [(100, 0, False), (204, treated_leaf_effect, True)]
    assert_rows(leaves_df.select("row_count", "effect", "treat"), expected)
    assert all(
        df.filter(leaf.condition).count() == leaf.row_count
        for leaf in leaves_df.collect()
    )


@pytest.mark.parametrize("merchants", [600, 6000])
def test_error_tree_isolates_rarest_category_of_high_cardinality_feature(
    spark, merchants
):
    df = spark.range(30 * merchants + 25).selectExpr(
        "concat('m', id DIV 30) AS merchant"
    )
    nodes_df = error_tree(df, ["merchant"], F.col("merchant") == f"m{merchants}")
    leaves_df = nodes_df.filter("is_leaf").select("row_count", "errors")
    assert_rows(leaves_df, [(30 * merchants, 0), (25, 25)])
    assert all(len(node.condition) < 100 for node in nodes_df.collect())


@pytest.mark.parametrize("kind", ["error", "policy"])
def test_category_values_appear_in_conditions_but_not_query_plans(frame, kind):
    # The error tree treats null as a category, whereas the policy tree excludes null segments.
    shops = [None if kind == "error" else "", *(f"shop-{n}'s\\" for n in range(39))]
    df = frame(
        "shop string, call boolean, spend int, gains boolean",
        [
            (shop, call, 9 * call * (n % 2), n % 2 == 1)
            for n, shop in enumerate(shops)
            for call in [True, False] * 10
        ],
    )
    with recorded_plans() as plans:
        if kind == "error":
            leaves = (
                error_tree(df, ["shop"], F.col("gains")).filter("is_leaf").collect()
            )
        else:
            leaves = policy_tree(df, "call", "spend", [], ["shop"], cost=5).collect()
    assert not [plan for group in plans.values() for plan in group if "shop-" in plan]
    assert [leaf.row_count for leaf in leaves] == [400, 400]
    for leaf in leaves:
        assert_rows(
            df.filter(leaf.condition).groupBy("gains").count().drop("gains"), [(400,)]
        )


def test_chat_model_receives_full_history_by_default(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(2002).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "'2001' AS text"
    )
    assert (
        text.chat_scores(
            turns_df, text.make_chat_model(lambda history: str(len(history)))
        )
        .first()
        .exact_match
    )
