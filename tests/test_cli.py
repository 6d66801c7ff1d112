"""End-to-end CLI tests, from input files to output files. All inputs are synthetic."""

import hashlib
import json
import re
import shlex
from pathlib import Path

import pytest

from modelkeel import cli
from tests.support import assert_rows, data_folder, read_json_lines

WINDOW = "--start 2025-03-01T13:00+01:00 --end 2025-03-01T13:00"


def lines(*rows):
    return "\n".join(map(json.dumps, rows))


def make_answer_spans(trace_id, answer, document, end_time="2025-03-01 12:30:00"):
    """The spans of one answer on the context "the sky is blue", and of the lookup behind it."""
    question = {"question": "sky colour"}
    steps = {
        "top": {
            "inputs": question,
            "output": {"answer": answer, "context": "the sky is blue"},
        },
        "search": {"inputs": {"index_content": "weather"}, "span_type": "LLM"},
        "lookup": {"span_type": "Retrieval", "retrieval.query": question["question"]}
        | {"retrieval.documents": [{"document.content": document}]},
    }
    for parent, (name, attributes) in zip([None, *steps], steps.items(), strict=False):
        encoded = {
            k: v if isinstance(v, str) else json.dumps(v) for k, v in attributes.items()
        }
        span = {
            "trace_id": trace_id,
            "span_id": name,
            "parent_id": parent,
            "attributes": encoded,
        }
        yield span | dict.fromkeys(["start_time", "end_time", "written_at"], end_time)


@pytest.fixture
def run(spark, tmp_path, output, monkeypatch):
    """Write files under ``{input}``, run a command on them, and return its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command, files=None, dest=output):
        for name, text in (files or {}).items():
            path = tmp_path / "input" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        args = shlex.split(command.replace("{input}", str(tmp_path / "input")))
        return cli.main([*args, "--output", str(dest)])

    return run_command


def test_every_command_has_help_and_is_in_the_readme(capsys):
    readme = (Path(cli.__file__).parents[2] / "README.md").read_text("utf-8")
    commands = re.findall(
        r"^    ([a-z-]+)", cli.build_parser().format_help(), re.MULTILINE
    )
    assert "data-drift" in commands
    for command in commands:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert command in capsys.readouterr().out and f"`{command}`" in readme


def test_queries_are_listed_and_run_by_name(spark, run, output, capsys):
    assert cli.main(["list"]) == 0 and "pass_at_k: Estimate" in capsys.readouterr().out
    assert run(f"query pass_at_k --tables {data_folder('sf0.001')}") == 0
    assert spark.read.parquet(output).columns == ["model", "k", "tasks", "pass_rate"]


def test_ingest_logs(spark, run, output, capsys):
    line = json.dumps({"id": "e", "log_type": "model_inputs", "data": [{"x": [1]}]})
    command = f"ingest-logs --input {{input}} {WINDOW} --fields 'x array<int>'"
    assert run(command, {"2025/03/01/13/a.jsonl": line}) == 1
    assert "holds no logs" in capsys.readouterr().err
    assert run(command, {"2025/03/01/12/a.jsonl": line}) == 0
    assert_rows(spark.read.parquet(output), [("e", "0", "[1]")])


@pytest.mark.parametrize(
    "command", ["ingest-spans", "assemble-traces", "assemble-traces --without-trees"]
)
def test_span_commands(spark, run, output, command):
    span = dict.fromkeys(["start_time", "end_time"], "2025-03-01 12:30:00")
    span |= {
        "trace_id": "t",
        "span_id": "s",
        "attributes": {"inputs": "in", "output": "out"},
    }
    assert (
        run(f"{command} --input {{input}} {WINDOW}", {"a.jsonl": json.dumps(span)}) == 0
    )
    assert_rows(spark.read.parquet(output).select("trace_id", "output"), [("t", "out")])


@pytest.mark.parametrize(
    "command, alert",
    [
        (
            "data-drift --categorical x --categorical-metric PearsonsChiSquaredTest",
            "Pearsons",
        ),
        ("data-quality --tolerance 0.1", "OutOfBounds"),
    ],
)
def test_monitor_commands(run, output, command, alert):
    input_args = (
        "--format csv --features x --baseline {input}/old.csv --target {input}/new.csv"
    )
    files = {"old.csv": "y,x\n1,1\n2,2\n", "new.csv": "y,x\r\n7,2\r\n7,9\r\n"}
    assert run(f"{command} {input_args}", files) == 0
    (record,) = read_json_lines(f"{output}/alerts")
    assert record["metric_name"].startswith(alert)


def test_model_performance_reads_join_tables_output(frame, run, tmp_path, output):
    frame("k int, guess string", [(1, "a"), (2, "a")]).write.parquet(f"{tmp_path}/left")
    frame("k int, truth string", [(1, "a"), (2, "b")]).write.parquet(
        f"{tmp_path}/right"
    )
    path_args = (
        f"--left {tmp_path}/left --right {tmp_path}/right --output {tmp_path}/input"
    )
    assert cli.main(shlex.split(f"join-tables --key k {path_args}")) == 0
    threshold_args = """--thresholds '{"Accuracy": 0.6, "Recall": 0.4}'"""
    assert (
        run(
            f"model-performance --input {{input}} --classes truth guess {threshold_args}"
        )
        == 0
    )
    assert [alert["metric_name"] for alert in read_json_lines(f"{output}/alerts")] == [
        "Accuracy"
    ]


def test_batch_score(run, output):
    command = (
        "batch-score --input {input} --client modelkeel.stand_ins:hashing_endpoint"
    )
    line = '{"custom_id": "a", "prompt": "abc", "max_tokens": 1}'
    assert (
        run(f"""{command} --extra-fields '{{"max_tokens": 5}}'""", {"a.jsonl": line})
        == 0
    )
    assert (
        read_json_lines(f"{output}/results")[0]["request"]
        == '{"prompt":"abc","max_tokens":5}'
    )


@pytest.mark.parametrize(
    "command",
    [
        "chunk-documents",
        "refresh-index --embedder modelkeel.stand_ins:hashing_embedder",
    ],
)
def test_document_commands(spark, run, output, command):
    files = {"guide.md": "a b c", "deep/guide.rst": "d", "other.md": "e"}
    options = "--input {input} --pattern 'guide*' --extensions .md .rst --chunk-size 2"
    assert run(f"{command} {options}", files) == 0
    assert spark.read.parquet(output).count() == 3


def test_partition_series(spark, run, output):
    command = "partition-series --input {input} --format csv --keys state"
    assert run(command, {"a.csv": "state,n\nN/S,1\né,2\n"}) == 0
    assert_rows(spark.read.parquet(output), [("N/S", 1, "N/S"), ("é", 2, "é")])


def test_training_table(spark, frame, run, tmp_path, output):
    history_df = frame(
        "k int, t string, price int", [(1, "2025-01-01", 3), (1, "2025-01-03", 4)]
    )
    history_df.selectExpr("k", "timestamp(t) AS t", "price").write.parquet(
        f"{tmp_path}/shop"
    )
    command = f"training-table --input {{input}} --format csv --feature-set shop {tmp_path}/shop"
    files = {"a.csv": "k,t\n1,2025-01-01 05:00:00\n1,2025-01-02 05:00:00\n"}
    assert run(f"{command} --keys k --time t --max-age-hours 6", files) == 0
    assert_rows(
        spark.read.parquet(f"{output}/table").select("shop_price"), [(3,), (None,)]
    )


@pytest.fixture
def shifted_sides(spark, tmp_path):
    """Return CLI options for two tables: ``y`` is ``a`` in one and a shifted ``b`` in the other."""
    df = spark.range(400).selectExpr(
        "id % 20 / 2 AS a", "id DIV 20 / 2 AS b", "'live' AS slot"
    )
    df.selectExpr("*", "a AS y").write.parquet(f"{tmp_path}/old")
    df.selectExpr("a", "b + 50 AS b", "slot", "b + 50 AS y").write.parquet(
        f"{tmp_path}/new"
    )
    return f"--baseline {tmp_path}/old --target {tmp_path}/new --history {tmp_path}/history"


def test_drift_of_an_unimportant_feature_raises_no_alert(
    spark, run, shifted_sides, tmp_path
):
    assert (
        run(f"data-drift {shifted_sides} --important-to y --top 1 --run-day 2025-03-01")
        == 0
    )
    assert not read_json_lines(tmp_path / "output/alerts")
    history_df = spark.read.parquet(f"{tmp_path}/history/data_drift/day=2025-03-01")
    assert_rows(history_df.select("feature_name", "metric_value"), [("a", 0.0)])


@pytest.mark.parametrize(
    "command",
    [
        "attribution-drift --features a b --outcomes y y",
        "prediction-drift --numerical y --deployment slot",
    ],
)
def test_alerts_link_to_their_details(run, shifted_sides, output, command):
    assert run(f"{command} {shifted_sides}") == 0
    (alert,) = read_json_lines(f"{output}/alerts")
    assert list(Path(output, alert["details"]).rglob("*.parquet"))


def test_span_tokens_judge_answers_and_diagnose_indexes(spark, run, output):
    spans = [
        *make_answer_spans("t1", "sky", "sky colour"),
        *make_answer_spans("t2", "green", "grass"),
    ]
    assert run("span-tokens --input {input}", {"a.jsonl": lines(*spans)}) == 0
    assert spark.read.parquet(f"{output}/metrics/span_tokens").first().requests == 2
    judge_args = "--input {input} --judge modelkeel.stand_ins:overlap_judge --metrics groundedness"
    assert run(f"judge-answers {judge_args} relevance") == 0
    report = [
        record["metric"]
        for record in read_json_lines(f"{output}/signals/answer_quality")
    ]
    violation_groups = [
        metric["group"] for metric in report if metric["name"] == "ViolationCount"
    ]
    assert len(violation_groups) == 3
    for group in violation_groups:
        violations = read_json_lines(f"{output}/{group['details']}")
        assert (
            len(violations)
            == group["dimensions"][0]["value"]
            == (1 if "name" in group else 2)
        )
    assert run(f"diagnose-indexes {judge_args}") == 0
    evidence = {
        row["trace_id"]: row["evidence"] for row in read_json_lines(f"{output}/actions")
    }
    assert evidence == {"t1": "good", "t2": "bad"}


def test_benchmark_pipeline_end_to_end(run, tmp_path, output):
    # The stub endpoint chooses its answer letter from the length of the last message.
    records = [
        {
            "record_id": n,
            "dataset": "quiz",
            "split": "test",
            "q": "?" * n,
            "a": "ABCC"[n % 4],
        }
        for n in range(1, 9)
    ]
    steps = {
        "sample": "sample --input {input} --ratio 0.5",
        "crafted": f"craft-prompts --input {tmp_path}/sample --pool {{input}} --text q"
        " --completion 'lower(a)' --shots 2",
        "scored": f"benchmark --input {tmp_path}/crafted/prompts"
        " --client modelkeel.stand_ins:quiz_endpoint",
        "cleaned": f"clean-predictions --input {tmp_path}/scored/predictions"
        f" --labels '{json.dumps({letter: letter.lower() for letter in 'ABCD'})}'",
    }
    for step_dir, command in steps.items():
        assert run(command, {"a.jsonl": lines(*records)}, dest=tmp_path / step_dir) == 0
    input_args = (
        f"--input {tmp_path}/cleaned --truth-table {tmp_path}/scored/ground_truth"
    )
    assert run(f"evaluate {input_args} --format jsonl --task classification") == 0
    (metrics,) = read_json_lines(output)
    assert (metrics["row_count"], metrics["accuracy"]) == (4, 0.75)


def test_finetune_data(run, output):
    files = {
        "a.jsonl": lines(*({"record_id": n, "q": "a b", "a": "c"} for n in range(5)))
    }
    command = (
        "finetune-data --input {input} --test {input} --text q --target a --length 4"
    )
    assert run(command, files) == 0
    subsets = [record["subset"] for record in read_json_lines(output)]
    assert [subsets.count(name) for name in ("train", "validation", "test")] == [
        4,
        1,
        5,
    ]


def test_distill(run, output):
    messages = [
        {"role": "system", "content": "Count."},
        {"role": "user", "content": "one two"},
    ]
    chat = {"record_id": 1, "split": "train", "messages": messages}
    command = "distill --input {input} --teacher modelkeel.stand_ins:counting_teacher"
    assert (
        run(f"{command} --open-questions --deliberate steps", {"a.jsonl": lines(chat)})
        == 0
    )
    (distilled,) = read_json_lines(f"{output}/splits")
    assert distilled["messages"] == [*messages, {"role": "assistant", "content": "2"}]


def test_call_report(spark, run, output):
    assert run(f"call-report --input {data_folder('sf0.001')}/call_log.parquet") == 0
    for table in ("tokens/metrics", "minibatches", "endpoints", "congestion"):
        assert not spark.read.parquet(f"{output}/{table}").isEmpty()


def test_assess(spark, run, output):
    rows = "".join(
        f"{n},{'ab'[n % 2]},yes,{'yes' if n < 60 else 'no'}\n" for n in range(90)
    )
    command = (
        "assess --input {input} --format csv --positive yes --numerical x --sensitive g"
    )
    scorecard_args = (
        """--cohorts '{"low": "x < 50"}' --targets '{"recall": ">= 0.8"}'"""
    )
    assert (
        run(
            f"{command} {scorecard_args}",
            {"a.csv": f"x,g,ground_truth,prediction\n{rows}"},
        )
        == 0
    )
    scorecard_df, fairness_df, slices_df, tree_df = (
        spark.read.parquet(f"{output}/{name}")
        for name in ("scorecard", "fairness", "slices", "error_tree")
    )
    assert_rows(
        scorecard_df.select("cohort", "meets_targets"), [("all", False), ("low", True)]
    )
    assert_rows(
        fairness_df.select("group_value", "selection_ratio"), [("a", 1.0), ("b", 1.0)]
    )
    assert_rows(slices_df.filter("recall = 0").select("slice"), [("q4",)])
    assert_rows(
        tree_df.filter("is_leaf").select("row_count", "errors"), [(60, 0), (30, 30)]
    )


def test_document_indexing_search_and_question_generation(spark, run, tmp_path, output):
    embedder = "--embedder modelkeel.stand_ins:hashing_embedder"
    search = f"search-index --input {{input}}/q.jsonl --index {tmp_path}/index {embedder} --top 1"
    questions = lines(
        {"query_id": 1, "question": "red rose"}, {"query_id": 2, "question": ""}
    )
    assert (
        run(search, {"a.txt": "red  rose", "b.txt": "blue sky", "q.jsonl": questions})
        == 1
    )
    assert (
        run(f"refresh-index --input {{input}} {embedder}", dest=tmp_path / "index") == 0
    )
    assert run(search) == 0
    contexts_df = spark.read.parquet(output).select("query_id", "context")
    assert_rows(contexts_df, [(1, "Content: red rose\nSource: a.txt#0"), (2, "")])
    assert run("chunk-documents --input {input}", dest=tmp_path / "chunks") == 0
    writer = "--writer modelkeel.stand_ins:extractive_writer"
    assert (
        run(
            f"generate-questions --input {tmp_path}/chunks {writer}",
            dest=tmp_path / "qa",
        )
        == 0
    )
    assert len(read_json_lines(tmp_path / "qa/pairs")) == 2


@pytest.mark.parametrize(
    "command, table, column, values",
    [
        ("forecast --percentiles 50", "forecasts", "q50", [8.0]),
        ("forecast --level shop", "forecasts", "forecast", [8.0, 8.0]),
        ("backtest --origins 1", "errors", "mae", [1.0, 1.0, 1.0]),
    ],
)
def test_forecast_commands(spark, run, output, command, table, column, values):
    rows = "".join(
        f"s,2025-01-0{day},{n}\n" for day, n in enumerate([2, 4, 6, 9], start=1)
    )
    input_args = "--input {input} --format csv --keys shop --period day --period-days 1 --quantity n"
    options = f"{input_args} --cutoff 2025-01-04 --horizon 1"
    assert run(f"{command} {options}", {"a.csv": f"shop,day,n\n{rows}"}) == 0
    assert_rows(
        spark.read.parquet(f"{output}/{table}").select(column), list(zip(values))
    )


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("stream-logs --fields 'x int'", "elements", 2),
        ("stream-usage", "usage", 2),
        ("stream-traces", "traces", 1),
        ("stream-drift --numerical x --baseline {input}/../baseline", "history", 1),
    ],
)
def test_stream_commands_write_finalized_rows(
    spark, run, tmp_path, output, command, table, rows
):
    spark.range(3).toDF("x").write.parquet(f"{tmp_path}/baseline")
    columns = [
        "event_time",
        "written_at",
        "start_time",
        "end_time",
        "trace_id",
        "span_id",
    ]
    fields = {"model": "m", "status_code": 200, "x": 1, "data": [{"x": 1}]}
    events = (
        dict.fromkeys(columns, f"2025-03-0{day}T12:10:00") | fields for day in (1, 5)
    )
    options = "--input {input} --state-partitions 1"
    assert run(f"{command} {options}", {"a.jsonl": lines(*events)}) == 0
    assert spark.read.parquet(f"{output}/{table}").count() == rows


def test_scheduled_runs_read_only_their_partitions_and_overwrite_only_their_window(
    spark, run, output
):
    def make_span(trace_id, end_time):
        times = dict.fromkeys(["start_time", "end_time"], f"2025-03-01 {end_time}:00")
        payloads = {"inputs": "in", "output": "out"}
        return json.dumps(
            {"trace_id": trace_id, "span_id": "s", "attributes": payloads, **times}
        )

    files = {"2025/03/01/12/a.jsonl": make_span("noon", "12:30")}
    files["2025/03/01/20/a.jsonl"] = (
        f"{make_span('late', '12:31')}\n{make_span('evening', '20:30')}"
    )
    for window in (WINDOW, "--start 2025-03-01T20:00 --end 2025-03-01T21:00", WINDOW):
        assert run(f"ingest-trace-window --input {{input}} {window}", files) == 0
    for table in ("spans", "traces"):
        stored_df = spark.read.parquet(f"{output}/{table}")
        assert_rows(stored_df.select("trace_id"), [("noon",), ("evening",)])
    for option, count in (("", 2), ("--max-delay-hours 2", 1)):
        assert (
            run(
                f"ingest-spans --input {{input}} {WINDOW} {option}",
                dest=f"{output}/typed",
            )
            == 0
        )
        assert spark.read.parquet(f"{output}/typed").count() == count


def test_monitor_publishes_signals_in_one_manifest(run, output):
    input_args = (
        "--format csv-lines --baseline {input}/old.csv --target {input}/new.csv"
    )
    files = {"old.csv": "y,x\na,a\nb,b\n", "new.csv": "y,x\na,a\na,b\na,\n"}
    performance_config = {"classes": ["y", "x"], "thresholds": {"Accuracy": 0.6}}
    signals = json.dumps({"data_quality": {}, "model_performance": performance_config})
    assert (
        run(f"""monitor {input_args} --signals '{{"data_drifts": {{}}}}'""", files) == 1
    )
    assert run(f"monitor {input_args} --signals '{signals}'") == 0
    manifest = json.loads(Path(output, "manifest.json").read_text())["signals"]
    assert list(manifest) == ["data_quality", "model_performance"]
    metrics = [
        row["metric"] for row in read_json_lines(f"{output}/{manifest['data_quality']}")
    ]
    assert [m["group"]["value"] for m in metrics if m["name"] == "RowCount"] == [3]
    assert [alert["metric_value"] for alert in read_json_lines(f"{output}/alerts")] == [
        0.5
    ]


def test_rag_pipeline_end_to_end(spark, run, tmp_path, output):
    queries = lines(
        {"query_id": 1, "question": "is the sky blue"}, {"query_id": 2, "question": " "}
    )
    files = {
        "docs/a.txt": "the sky is blue",
        "docs/b.txt": "grass grows",
        "asked.jsonl": queries,
    }
    assert (
        run("chunk-documents --input {input}/docs", files, dest=tmp_path / "chunks")
        == 0
    )
    input_args = f"--input {{input}}/asked.jsonl --chunks {tmp_path}/chunks --top 1"
    stubs = "modelkeel.stand_ins"
    model_args = f"--embedder {stubs}:counting_embedder --chat {stubs}:hashing_chat"
    assert (
        run(f"answer-questions {input_args} {model_args}", dest=tmp_path / "run") == 0
    )
    (answer,) = spark.read.parquet(f"{tmp_path}/run/answers").collect()
    assert answer.context == "Content: a.txt\nthe sky is blue\nSource: a.txt"
    judge_args = f"--judge {stubs}:cited_overlap_judge"
    assert run(f"evaluate-answers --input {tmp_path}/run/answers {judge_args}") == 0
    means = json.loads(Path(output, "means.json").read_text())
    assert list(means.values()) == [1, 1, 5, None, None]


def test_image_commands(frame, run, tmp_path, output):
    images_df = frame(
        "path string, content binary, class_id int", [("a.png", b"made up", 0)]
    )
    images_df.write.parquet(f"{tmp_path}/input")
    assert run("export-images --input {input} --classes cat") == 0
    assert (
        run(
            "multimodal-data --input {input} --label class_id --image path --drop content"
        )
        == 0
    )
    assert read_json_lines(f"{output}/manifest")[0]["label"] == "cat"
    assert read_json_lines(f"{output}/examples") == [
        {"path": "a.png", "numbers": [], "tokens": []}
    ]


def test_insight_commands(spark, run, output):
    rows = [
        {"id": n, "income": 400 * n, "offer": n % 3 == 0, "question": "ab"[n % 2]}
        | {"spend": n + 9 * (n % 3 == 0), "embedding": [n % 2, 1 - n % 2]}
        for n in range(90)
    ]
    input_args = "--input {input} --format jsonl"
    model_args = "--model modelkeel.stand_ins:spend_rule"
    command = f"explain-features {input_args} {model_args} --features income id --target spend"
    assert run(command, {"rows.jsonl": lines(*rows)}) == 0
    importance_df = spark.read.parquet(f"{output}/importance")
    assert_rows(
        importance_df.filter("importance > 0").select("feature_name"), [("income",)]
    )
    assert run(command.replace("-features", "-predictions --key id", 1)) == 0
    importance_df = spark.read.parquet(f"{output}/mean_contributions")
    assert_rows(
        importance_df.filter("importance > 0").select("feature_name"), [("income",)]
    )
    assert (
        run(
            f"treatment-effects {input_args} --treatment offer --outcome spend --features id"
        )
        == 0
    )
    assert json.loads(Path(output, "mean_effect.json").read_text())[
        "effect"
    ] == pytest.approx(9)
    assert run(f"find-topics {input_args} --dimensions 2", dest=f"{output}/topics") == 0
    topics_df = spark.read.parquet(f"{output}/topics").select("question", "keywords")
    assert_rows(topics_df.distinct(), [("a", ["a"]), ("b", ["b"])])


@pytest.mark.parametrize(
    "command",
    [
        "index-vectors --input {input}/vectors.jsonl --format jsonl --key path --dimensions 2",
        "index-images --input {input}/images --model modelkeel.stand_ins:byte_share_embedder",
    ],
)
def test_link_neighbors_reads_stored_index(spark, run, output, command):
    vectors = {"a": [1.0, 0.0], "b": [2.0, 0.0], "unusable": [0.0]}
    files = {
        "vectors.jsonl": lines(
            *({"path": p, "embedding": v} for p, v in vectors.items())
        )
    }
    assert (
        run(
            command, files | {"images/a": "x", "images/b": "xx"}, dest=f"{output}/index"
        )
        == 0
    )
    assert run(f"link-neighbors --index {output}/index", dest=f"{output}/links") == 0
    assert_rows(
        spark.read.parquet(f"{output}/links"), [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)]
    )


def test_search_cells_reads_stored_cell_index(spark, run, output):
    vectors = {"a": [1.0, 0.0], "b": [0.0, 2.0], "c": [0.0, 1.0], "unusable": [0.0]}
    files = {
        "vectors.jsonl": lines(
            *({"path": p, "embedding": v} for p, v in vectors.items())
        )
    }
    input_args = "--input {input}/vectors.jsonl --format jsonl --key path"
    assert (
        run(f"index-cells {input_args} --dimensions 2", files, dest=f"{output}/index")
        == 0
    )
    assert (
        run(
            f"search-cells {input_args} --index {output}/index --top 1",
            dest=f"{output}/hits",
        )
        == 0
    )
    expected = [("a", 1, "a", 1.0), ("b", 1, "b", 1.0), ("c", 1, "b", 1.0)]
    assert_rows(spark.read.parquet(f"{output}/hits"), expected)


def test_trained_series_models_forecast_future_rows(spark, run, output):
    weekly_rows = [
        f"a,2024-01-{1 + 7 * n:02},{n % 2},{n + 10 * (n % 2)}" for n in range(5)
    ]
    files = {"past.csv": "\n".join(["shop,week_start,promotion,demand", *weekly_rows])}
    files["future.csv"] = "shop,week_start,promotion\na,2024-02-05,1"
    options = "--format csv --keys shop --period week_start --quantity demand --covariates promotion"
    options += " --model modelkeel.stand_ins:promotion_model"
    assert (
        run(
            f"train-series --input {{input}}/past.csv {options}",
            files,
            f"{output}/models",
        )
        == 0
    )
    assert (
        run(
            f"forecast-rows --input {{input}}/future.csv {options} --stored {output}/models"
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{output}/forecasts").select("forecast"), [(15.0,)])


def test_commands_run_user_supplied_code(spark, run, output):
    record = {
        "record_id": 1,
        "dataset": "d",
        "split": "s",
        "task": "qa",
        "embedding": [0.9],
    }
    files = {
        "records.jsonl": lines(record | {"question": "a b", "answers": ["a", "c d"]})
    }
    files["model/model.json"] = json.dumps({"classes": ["far", "near"], "shape": [1]})
    files["model/means.json"] = json.dumps({"far": [5], "near": [1]})
    input_args = "--input {input}/records.jsonl --format jsonl"
    stubs = "modelkeel.stand_ins"
    model_args = f"--model {{input}}/model --loader {stubs}:load_nearest_mean"
    assert run(f"predict {input_args} {model_args} --key record_id", files) == 0
    assert read_json_lines(f"{output}/predictions") == [
        {"record_id": 1, "prediction": "near"}
    ]
    assert (
        run(
            f"expand-records {input_args} --processor {stubs}:PromptPairs",
            dest=f"{output}/p",
        )
        == 0
    )
    pair_args = (
        f"--input {output}/p --format jsonl --prediction prompt --truth completion"
    )
    evaluator = "modelkeel.operators.evaluation.word_errors:WordErrorRate"
    assert run(f"run-evaluator {pair_args} --evaluator {evaluator} --name words") == 0
    assert [row["words"]["edits"] for row in read_json_lines(f"{output}/metrics")] == [
        3
    ]


def test_benchmark_questions_records_quality_latency_and_parameters(run, output):
    digest = hashlib.sha256(b"1? one\n\nWhy? ").hexdigest()
    pool = [
        {"record_id": n, "text": f"{n}? ", "answers": [a]}
        for n, a in ((2, "two"), (1, "one"))
    ]
    cases = [
        {"record_id": n, "text": "Why? " * n, "answers": ["x", digest]} for n in (1, 2)
    ]
    input_args = "--input {input}/cases --pool {input}/pool --shots 1"
    command = f"benchmark-questions {input_args} --client modelkeel.stand_ins:hashing_endpoint"
    assert run(command, {"cases": lines(*cases), "pool": lines(*pool)}) == 0
    (record,) = read_json_lines(f"{output}/results")
    assert record["quality"] == {"cases": 2, "exact_match": 0.5, "f1": 0.5}
    assert record["latency"]["max_ms"] >= 0 and record["parameters"]["shots"] == 1
