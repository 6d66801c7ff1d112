"""Tests for sampling, prompts and fine-tuning data. All records and chat turns are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError, NoDataError, TooManyFailuresError
from modelkeel.jobs import datasets, finetuning, multimodal
from modelkeel.operators.datasets import prompts
from modelkeel.operators.datasets.conversations import make_reasoning_teacher
from modelkeel.operators.datasets.examples import build_answer_windows
from modelkeel.operators.datasets.image_manifest import build_classification_manifest
from modelkeel.operators.datasets.sampling import (
    SamplingConfig,
    sample_files,
    sample_fraction,
)
from tests.support import assert_rows, read_json_lines

CHAT_SCHEMA = (
    "id int, split string, messages array<struct<role: string, content: string>>"
)


def make_quiz_records():
    for i in range(60):
        yield {
            "record_id": i * 7,
            "dataset": "ab"[i % 2],
            "split": "test" if i % 3 == 0 else "train",
            "task": "choice",
            "question": [" Why [title] [step] so?", "Same?", f"Q{i}", "", None][i % 5],
            "choices": [["x", " y [z]", "x"], ["x", None], None, list("wxyz")][
                i % 7 % 4
            ],
            "answers": [["B"], ["C"], ["A"], ["b"], ["Z"], []][i % 11 % 6],
        }


@pytest.mark.parametrize(
    "name", ["sample_random", "few_shot_prompts", "prepare_multiple_choice"]
)
def test_randomized_queries_are_independent_of_row_order(checked_query, name):
    records = list(make_quiz_records())
    results = [
        checked_query(name, bench_records=rows) for rows in (records, records[::-1])
    ]
    assert results[0] and sorted(map(str, results[0])) == sorted(map(str, results[1]))


def test_fingerprint_depends_on_content_and_order_but_not_ids(checked_query):
    a = {"question": "a", "context": ""}
    b = {"question": "b"}
    files = {
        "original": [a, b],
        "copy": [a, b],
        "swapped": [b, a],
        "repeated": [a, b, b],
        "null": [{"question": "a"}, b],
        "moved": [{"question": "", "context": "a"}, b],
        "listed": [a, b | {"choices": []}],
    }
    records = [
        r | {"dataset": name, "split": "x"}
        for name, group in files.items()
        for r in group
    ]
    records_with_ids = [record | {"record_id": i} for i, record in enumerate(records)]
    rows = checked_query("dataset_fingerprint", bench_records=records_with_ids[::-1])
    assert len({row["fingerprint"] for row in rows}) == len(files) - 1


@pytest.mark.parametrize(
    "arguments",
    [("head",), ("head", 1, 0.5), ("tail", None, 1.5), ("random", 0), ("middle", 1)],
)
def test_invalid_sampling_configs_are_rejected(arguments):
    with pytest.raises(InvalidInputError):
        SamplingConfig(*arguments)


def test_sample_count_is_capped_at_smallest_file_unless_duplicating(frame):
    df = frame("f string, id int", [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5)])
    tail_df, duplicated_df = sample_files(
        df, ["f"], "id", SamplingConfig("tail", 3), SamplingConfig("duplicate", 4)
    )
    assert_rows(tail_df.select("id", "line_no"), [(2, 0), (3, 1), (4, 0), (5, 1)])
    assert [row.id for row in duplicated_df.orderBy("f", "line_no").collect()] == [
        1,
        2,
        3,
        1,
        4,
        5,
        4,
        5,
    ]


def test_different_seeds_produce_different_samples_of_exact_size(spark):
    configs = [SamplingConfig("random", ratio=0.29, seed=seed) for seed in (0, 1)]
    samples = sample_files(spark.range(100), [], "id", *configs)
    first_ids, second_ids = (
        {row.id for row in sample_df.collect()} for sample_df in samples
    )
    assert len(first_ids) == len(second_ids) == 29 and first_ids != second_ids


def test_empty_sample_falls_back_to_five_rows(spark):
    assert sample_fraction(spark.range(20), ["id"], 1e-9).count() == 5


def test_shots_are_sampled_uniformly_from_other_examples(spark, frame):
    pool_df = frame("id bigint, text string", enumerate("abxxcd")).withColumn(
        "completion", F.lit("")
    )
    df = spark.range(2400).withColumn("text", F.lit("x"))
    sampled_rows = (
        prompts.with_shots(df, pool_df, [], "id", 2).select("shots.id").collect()
    )
    pair_counts = Counter(tuple(row.id) for row in sampled_rows)
    assert {shot_id for pair in pair_counts for shot_id in pair} == {0, 1, 4, 5}
    assert len(pair_counts) == 12 and all(
        140 < count < 260 for count in pair_counts.values()
    )
    with pytest.raises(InvalidInputError, match="fewer than 5"):
        prompts.with_shots(df, pool_df, [], "id", 5)


def test_prefix_is_prepended_to_prompt_and_first_user_turn(frame, output):
    df = frame("id int, text string, completion string", [(1, "Q", "A")])
    prompts_df = datasets.craft_prompts(
        df, df, output, "id", [], shots=0, prefix="Go: "
    )
    assert_rows(prompts_df, [(1, [], "Go: Q", [("user", "Go: Q")], "A", 2)])


def test_processor_can_drop_and_add_records(spark, output):
    def repeat(records):
        return ({"n": record["id"]} for record in records for _ in range(record["id"]))

    datasets.reshape_records(
        spark.range(3), output, processor=repeat, processor_schema="n int"
    )
    assert sorted(record["n"] for record in read_json_lines(output)) == [1, 2, 2]
    with pytest.raises(NoDataError):
        datasets.reshape_records(
            spark.range(1), output, processor=repeat, processor_schema="n int"
        )


def test_only_selected_splits_are_imported(frame, output):
    rows = [("a", "test", 5), ("a", "train", 1), ("a", "test", 2), ("b", "test", 3)]
    df = frame("dataset string, split string, id int", rows)
    imported_df = datasets.import_splits(
        df, output, "id", datasets=["a"], splits=["test"]
    )
    assert_rows(imported_df.select("id", "line_no"), [(2, 0), (5, 1)])


def test_train_validation_split_is_80_20_when_test_set_is_supplied(spark, output):
    df = spark.range(10).selectExpr("id", "'a b' AS text", "'c' AS target")
    supplied = {"test": df.limit(3)}
    finetuning.prepare_finetune_data(
        df, output, "text", "target", "id", 4, supplied=supplied
    )
    records = read_json_lines(output)
    assert Counter(r["subset"] for r in records) == {
        "train": 8,
        "validation": 2,
        "test": 3,
    }
    assert records[0]["tokens"] == ["a", "b", "c", "<pad>"]


def test_answer_span_is_set_only_in_windows_containing_full_first_occurrence(frame):
    df = frame("context string, answer string", [("a b x y c x y", "x y")])
    windows_df = build_answer_windows(df, "context", "answer", size=3, overlap=1).drop(
        "tokens"
    )
    assert_rows(windows_df, [(0, 0, None, None), (1, 2, 0, 1), (2, 4, None, None)])


def test_distillation_completes_chats_and_reports_failures(frame, output):
    def teacher(messages):
        if messages[-1]["content"] == "hard":
            raise ConnectionError
        return "reply"

    easy, hard = (
        [("system", "s"), ("user", question)] for question in ("easy", "hard")
    )
    df = frame(
        CHAT_SCHEMA, [(0, "train", easy), (1, "train", hard), (2, "train", easy * 2)]
    )
    with pytest.raises(TooManyFailuresError):
        finetuning.distill_conversations(df, output, teacher, "id", multi_turn=False)
    reasons = {
        record["id"]: record["reason"]
        for record in read_json_lines(f"{output}/rejected")
    }
    assert reasons == {1: "teacher_failed", 2: "too_long"}
    accepted_df = finetuning.distill_conversations(
        df, output, teacher, "id", False, min_success=0.5
    )
    assert_rows(accepted_df, [(0, "train", [*easy, ("assistant", "reply")], 1)])


def test_splits_with_too_few_valid_chats_are_reported(frame, output):
    chat = [("system", "s"), ("user", "u"), ("assistant", "a")]
    chats = [
        (0, "train", chat),
        (1, "train", chat),
        (2, "test", chat),
        (3, "test", None),
    ]
    finetuning.check_conversations(frame(CHAT_SCHEMA, chats), output, minimum=2)
    assert [r["split"] for r in read_json_lines(output) if r["too_small"]] == ["test"]


@pytest.mark.parametrize(
    "reply, result",
    [
        ('{"reason": "2 and 2", "answer": 4}', "4"),
        ('[{"answer": "first draft"}, {"answer": "last draft"}]', "last draft"),
        ('{"reason": "lost"}', None),
        ("Four.", None),
        ("[]", None),
        (None, None),
    ],
)
def test_reasoning_teacher_returns_only_final_answer(reply, result):
    # The chat and the teacher's replies are synthetic test data.
    chat = [{"role": "system", "content": "Add."}, {"role": "user", "content": "2 + 2"}]
    received = []
    assert (
        make_reasoning_teacher(
            lambda messages: received.extend(messages) or reply, "Think."
        )(chat)
        == result
    )
    assert [message["content"] for message in received] == ["Think.", "2 + 2"]


def test_manifest_maps_class_ids_to_names_for_existing_images(frame):
    labels_df = frame(
        "path string, class_id bigint", [("a", 1), ("b", -1), ("b", 2**40), ("gone", 0)]
    )
    manifest_df = build_classification_manifest(
        frame("path string", ["a", "b", "c"]), labels_df, ["cat", "dog"]
    )
    assert_rows(manifest_df, [("a", "dog"), ("b", None), ("b", None)])


def test_distillation_recovers_from_teacher_outage(frame, output):
    questions_df = frame(
        "id int, split string, question string", [(1, "train", "Why?")]
    )
    with pytest.raises(TooManyFailuresError):
        finetuning.distill_answers(
            questions_df, output, lambda _: None, "id", "Be brief."
        )
    distilled_df = finetuning.distill_answers(
        questions_df, output, lambda _: '{"answer": 7}', "id", "Be brief."
    )
    assert distilled_df.first().messages[-1].content == "7"


def test_images_are_exported_with_sequential_filenames_and_manifest(frame, output):
    rows = [("b.v1/x", b"same", 9), ("a/y.tar.PNG", b"same", 1)]
    images_df = frame("path string, content binary, class_id int", rows)
    datasets.export_labelled_images(images_df, output, ["cat", "dog"])
    entries = sorted(
        read_json_lines(f"{output}/manifest"), key=lambda entry: entry["image_url"]
    )
    first_entry = {"image_url": "images/image_000000000.PNG", "label": "dog"}
    assert entries == [first_entry, {"image_url": "images/image_000000001"}]
    assert all(
        Path(output, entry["image_url"]).read_bytes() == b"same" for entry in entries
    )


def test_multimodal_encodings_are_fitted_on_training_split_only(frame, output):
    rows = [
        ("a", "dog", 1.0, 20, "a dog"),
        ("a", "cat", 3.0, 10, None),
        ("a", "", 9.0, 5, ""),
    ]
    rows += [("b", "owl", None, 30, "an owl"), ("b", "dog", 50.0, 10, "")]
    df = frame(
        "image string, kind string, width double, site int, caption string", rows
    )
    modalities = multimodal.Modalities(
        "kind", "image", categorical=["site"], text=["caption"]
    )
    assert_rows(
        multimodal.prepare_multimodal_examples(df, output, modalities),
        [
            ("a", "train", 1, 2, [1], ["a", "dog"]),
            ("a", "train", 0, 1, [3], []),
            ("b", "validation", None, 0, [2], ["an", "owl"]),
            ("b", "validation", 1, 1, [50], []),
        ],
    )
    with pytest.raises(InvalidInputError, match="kind"):
        multimodal.prepare_multimodal_examples(df.drop("kind"), output, modalities)
