"""Tests for user-defined models, evaluators and processors, using synthetic examples."""

import json
import os
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from modelkeel.errors import NoDataError
from modelkeel.jobs import evaluation, forecasting, stored_models
from modelkeel.operators.datasets.table_functions import (
    expand_records,
    register_processor,
)
from modelkeel.operators.evaluation import evaluators
from modelkeel.operators.evaluation.word_errors import WordErrorRate, edit_distance
from modelkeel.operators.forecasting.stored_models import FrameModel, SeriesColumns
from tests.brute_force import word_edit_distance
from tests.support import assert_rows, read_json_lines


def test_forecasts_match_local_model_and_isolate_failed_series(frame, output):
    def fit(history):
        last = history.iloc[-1]
        return SimpleNamespace(
            level=last["sales"], per_price=len(history) / int(last["price"])
        )

    def predict(fitted, future):
        assert list(future) == ["day", "price"] and future["price"].min() > 0
        point_forecast = fitted.level + fitted.per_price * future["price"].cumsum()
        return pd.DataFrame({"middle": point_forecast, "high": point_forecast + 1})

    schema = "shop string, day int, price int, sales double"
    history = [
        (shop, -day, day, 7.0 * day)
        for shop in ("a", None, "odd")
        for day in range(1, 5)
    ]
    history += [("a", 0, 9, None), ("zero", -1, 0, 1.0), ("gaps", -1, 1, float("nan"))]
    future = [(shop, day, day, 5.0) for shop in ("a", None) for day in (3, 1, 2)]
    future += [("odd", 1, -1, None), ("zero", 1, 1, None), ("gaps", 1, 1, None)]
    columns = SeriesColumns(["shop"], "day", "sales", ["price"])
    model = FrameModel(fit, predict, ["middle", "high"])
    path = f"{output}/models"
    forecasting.train_covariate_models(frame(schema, history), path, columns, model)
    actual = forecasting.forecast_future_rows(
        frame(schema, future), path, output, columns, model
    )

    history_pdf = pd.DataFrame(
        history[3::-1], columns=["shop", "day", "price", "sales"]
    )
    local = predict(
        fit(history_pdf), pd.DataFrame({"day": [1, 2, 3], "price": [1, 2, 3]})
    ).to_numpy()
    expected = [
        (s, day, "forecast", *local[day - 1].tolist()) for s, day, *_ in future[:6]
    ]
    error_statuses = {"odd": "failed", "zero": "failed", "gaps": "no_model"}
    expected += [
        (shop, 1, status, None, None) for shop, status in error_statuses.items()
    ]
    assert_rows(actual.select("shop", "day", "status", "middle", "high"), expected)
    assert "ZeroDivisionError" in actual.where("shop = 'zero'").first().error
    eval_columns = json.loads(Path(output, "evaluation.json").read_text())
    assert list(eval_columns.values()) == [["shop"], "day", "middle", "sales"]


def test_stored_model_loads_once_per_worker_and_receives_tensors(
    spark, frame, tmp_path, output
):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, 3, 4))
    inputs = rng.normal(size=(400, 2, 3))

    def predict_proba(tensors):
        exp_logits = np.exp(np.einsum("nij,ijk->nk", tensors, weights))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def counting_loader(read):
        (tmp_path / f"load-{os.getpid()}-{uuid.uuid4().hex}").touch()
        return stored_models.load_pickled(read)

    rows = [*enumerate(inputs.reshape(400, 6).tolist()), (400, None), (401, [1.0])]
    df = frame("id int, pixels array<double>", rows).repartition(40)
    path = f"{tmp_path}/model"
    with pytest.raises(NoDataError):
        stored_models.predict_table(df, path, output, "id", "pixels")
    pickled = cloudpickle.dumps(
        SimpleNamespace(predict_proba=predict_proba, classes_=[*"abcd"])
    )
    stored_models.save_model(spark, path, {"model.pkl": pickled}, "abcd", (2, 3))
    actual = stored_models.predict_table(
        df, path, output, "id", "pixels", loader=counting_loader, batch_size=3
    )

    local_probs = predict_proba(inputs)
    expected = [
        (n, "abcd"[probs.argmax()], probs.tolist())
        for n, probs in enumerate(local_probs)
    ]
    expected += [(400, None, None), (401, None, None)]
    assert_rows(actual.select("id", "prediction", "probabilities"), expected)
    loads_per_worker = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("load-*")
    )
    assert set(loads_per_worker.values()) == {1}
    timings = [
        line for line in read_json_lines(f"{output}/timings") if line["id"] < 400
    ]
    assert max(line["batch_size"] for line in timings) == 3
    assert all(
        line["start_s"] <= line["end_s"] and line["latency_ms"] >= 0 for line in timings
    )


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_brute_force(prediction, reference):
    assert edit_distance(prediction, reference) == word_edit_distance(
        prediction, reference
    )


@pytest.mark.parametrize("partitions", [1, 11])
def test_evaluators_match_single_pass_and_split_skewed_groups(
    spark, output, monkeypatch, partitions
):
    class VocabularyEvaluator:
        metrics = "words int, was_split boolean"

        def summarize(self, predictions, references):
            return {"words": set(predictions), "batches": 1}

        def merge(self, state, other):
            state["words"] |= other["words"]
            state["batches"] += other["batches"]
            return state

        def finish(self, state):
            return {"words": len(state["words"]), "was_split": state["batches"] > 1}

    monkeypatch.setattr(evaluators, "FAN_IN", 3)
    monkeypatch.setattr(evaluators, "_OPEN_GROUPS", 2)
    df = spark.range(24_000, numPartitions=partitions).selectExpr(
        "if(id % 10 = 0, NULL, 'hot') AS run",
        "if(id % 13 = 0, NULL, string(id % 50)) AS prediction",
        "concat(id % 25, ' more') AS ground_truth",
    )
    evaluator_map = {"errors": WordErrorRate(), "own words": VocabularyEvaluator()}
    actual = evaluation.run_evaluators(
        df, output, evaluator_map, {"run": ["run"], "all": []}
    )

    def evaluate_locally(condition):
        _, *texts = zip(*df.where(condition).collect(), strict=True)
        errors = evaluator_map["errors"].finish(
            evaluator_map["errors"].summarize(*texts)
        )
        return tuple(errors.values()), (len(set(texts[0])), True)

    groups = [
        ("run", "hot", "run = 'hot'"),
        ("run", None, "run IS NULL"),
        ("all", None, "true"),
    ]
    assert_rows(
        actual, [(scope, run, *evaluate_locally(cond)) for scope, run, cond in groups]
    )
    assert all(
        "word_error_rate" in line["errors"]
        for line in read_json_lines(f"{output}/metrics")
    )
    assert evaluators.evaluate_groups(df.limit(0), evaluator_map, {"all": []}).isEmpty()


def test_processor_defines_output_schema_and_is_callable_from_sql(spark, frame):
    class PartsProcessor:
        def columns(self, schema):
            return StructType([schema["id"], *schema["parts"].dataType.elementType])

        def expand(self, record):
            return (
                {"id": record["id"], **(part or {})} for part in record["parts"] or []
            )

    class UndeclaredColumnProcessor(PartsProcessor):
        def expand(self, record):
            return [{"surplus": 1}]

    rows = [
        (1, None),
        (2, []),
        (3, [("x", [2**60 + 1, None])]),
        (4, [None, ("y", None)] * 600),
    ]
    df = frame("id long, parts array<struct<name: string, sizes: array<long>>>", rows)
    expected = [
        (row_id, *(part or (None, None)))
        for row_id, parts in rows
        for part in parts or []
    ]
    expanded_df = expand_records(df, PartsProcessor())
    assert expanded_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("sizes", "array<bigint>"),
    ]
    assert_rows(expanded_df, expected)

    register_processor(spark, "parts_of", PartsProcessor())
    subquery = "SELECT 'k' AS id, array(named_struct('flag', true)) AS parts"
    assert_rows(
        spark.sql(f"SELECT flag, id FROM parts_of(TABLE({subquery}))"), [(True, "k")]
    )
    with pytest.raises(Exception, match="Undeclared columns: surplus"):
        expand_records(df, UndeclaredColumnProcessor()).collect()


def test_identity_processor_preserves_values_across_data_types(spark):
    class IdentityProcessor:
        def columns(self, schema):
            return schema

        def expand(self, record):
            return [record]

    values = [
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001'",
        "TIMESTAMP '2025-03-01 12:00:00Z'",
        "DATE '1900-01-01'",
        "12345678.90BD",
        "X'00FF'",
        "map('a', array(1, NULL))",
        "double('NaN')",
        "9007199254740993L",
    ]
    columns = (f"if(id = 0, {value}, NULL) AS c{n}" for n, value in enumerate(values))
    df = spark.range(2, numPartitions=1).selectExpr(*columns)
    assert (
        expand_records(df, IdentityProcessor()).toJSON().collect()
        == df.toJSON().collect()
    )
