"""Tests for reader and writer round trips, recovery and validation. Corrupt data is synthetic."""

import json
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from modelkeel import workspace
from modelkeel.errors import InvalidInputError, NoDataError
from modelkeel.functions.times import TimeWindow
from modelkeel.sources import reports
from modelkeel.sources.database import (
    get_configured_database,
    infer_varchar_column_types,
)
from modelkeel.sources.files import read_files, write_files
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.logs import read_log_window, write_hourly_partitions
from modelkeel.sources.records import read_records, write_records
from modelkeel.sources.tables import read_table, write_table
from modelkeel.sources.upserts import UpsertTable
from tests.support import assert_rows, read_json_lines


@pytest.mark.parametrize("file_format", ["parquet", "csv", "tsv", "jsonl"])
def test_special_characters_round_trip_in_each_format(
    spark, frame, output, file_format
):
    rng, alphabet = random.Random(0), " \t\n\r\"'\\,#a\0\x1a\x85\u2028\ufeffé😀"

    def random_text():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    rows = [
        (i, random_text(), random_text(), datetime(2025, 3, 9, 2, 30, 0, i))
        for i in range(2000)
    ]
    df = frame("id int, a string, b string, t timestamp_ntz", rows)
    write_table(df, output, file_format)
    assert_rows(read_table(spark, output, file_format, df.schema), rows)


def test_read_ignores_warns_or_raises_on_missing_input(spark, output, caplog):
    assert read_table(spark, output, "csv", "a int", on_empty="ignore").columns == ["a"]
    assert not caplog.text
    assert (
        read_table(spark, output, on_empty="warn").isEmpty()
        and "no data" in caplog.text
    )
    with pytest.raises(NoDataError):
        read_table(spark, output)
    with pytest.raises(InvalidInputError, match="Unknown format"):
        read_table(spark, output, "xlsx")


def test_write_overwrites_only_previous_output(spark, tmp_path, output):
    write_table(spark.range(5), output)
    write_table(spark.range(2), output)
    assert read_table(spark, output).count() == 2
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(InvalidInputError, match="no earlier run's output"):
            write_table(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_does_not_overwrite_table_from_another_application(spark, output):
    spark.range(3).write.parquet(output)
    with pytest.raises(InvalidInputError):
        write_table(spark.range(1), output)
    assert spark.read.parquet(output).count() == 3


@pytest.mark.parametrize("name", ["part-0.parquet", "_temporary/0/part-00000"])
def test_does_not_overwrite_unrelated_directory_resembling_partial_output(
    spark, tmp_path, name
):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text("keep me")
    with pytest.raises(InvalidInputError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_interrupted_write_has_no_success_marker_and_is_overwritten(spark, tmp_path):
    write_table(spark.range(9), str(tmp_path))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|TASK_WRITE_FAILED"):
        write_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), str(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists()
    (tmp_path / "part-left-behind.parquet").write_text(
        "made-up remains of a killed task"
    )
    write_table(spark.range(2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_csv_without_multiline_records_is_splittable(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "id,text\n" + "".join(f'{n},"a,b"\n' for n in range(500))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    actual = read_table(session, str(tmp_path), "csv-lines")
    assert actual.rdd.getNumPartitions() > 3
    assert_rows(actual, [(n, "a,b") for n in range(500)])


def test_line_numbers_are_sequential_per_file_across_splits(spark, output):
    df = spark.range(600).select(
        "id", F.expr("if(id % 6 = 0, 'a/é', 'big')").alias("file")
    )
    write_records(df.orderBy(F.hash("id")), output, ["id"], ["file"])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    actual = read_records(session, output, df.schema).select("id", "line_no")
    assert_rows(
        actual, [(i, i // 6 if i % 6 == 0 else i - i // 6 - 1) for i in range(600)]
    )


def test_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text('{"id": 1}\n{"id": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_records(spark, str(tmp_path), "id int")


def test_log_window_reads_full_hourly_partitions(spark, frame, output):
    arrivals = [
        datetime(2024, 12, 31, 22, 59),
        datetime(2024, 12, 31, 23),
        datetime(2025, 1, 1, 1),
    ]
    write_hourly_partitions(frame("t timestamp_ntz", arrivals), output, "t")
    assert Path(output, "2024/12/31/23").is_dir()
    window = TimeWindow(datetime(2024, 12, 31, 23, 30), datetime(2025, 1, 1, 1))
    assert_rows(
        read_log_window(spark, output, window, "t timestamp_ntz"), [(arrivals[1],)]
    )
    with pytest.raises(NoDataError):
        read_log_window(
            spark, output, TimeWindow(datetime(2025, 1, 1), window.end), "t string"
        )


def test_file_names_round_trip_without_path_traversal(spark, frame, tmp_path):
    paths = ["a b/é.txt", "_x/__init__.py", "../up.md", "c:d%5F%.gz", "[1]*?#.txt"]
    rows = [(path, path.encode()) for path in paths]
    root = tmp_path / "my files"
    write_files(frame("path string, content binary", rows), str(root))
    assert_rows(read_files(spark, str(root)).drop("size_bytes"), rows)
    assert list(tmp_path.iterdir()) == [root]


def test_database_supports_overwrites_and_range_partitioned_reads(spark, frame, output):
    database = get_configured_database(spark, output)
    rows = [(1, "é", date(2024, 1, 1)), (9, None, None), (None, "x", date(2025, 1, 1))]
    for _ in range(2):
        database.write(frame("id bigint, name string, day date", rows), "things")
    assert_rows(database.read(spark, "SELECT * FROM things", split_by='"id"'), rows)


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, frame, output):
    table = UpsertTable(spark, output, ["k"])
    assert table.read() is None
    table.upsert(frame("k int, v string", [(1, "old"), (2, "gone"), (3, "same")]))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|TASK_WRITE_FAILED"):
        table.upsert(
            spark.range(1).selectExpr(
                "int(id) AS k", "string(raise_error('stop')) AS v"
            )
        )
    Path(output, "change=2", "part-00000-cut.parquet").write_text("half a file")
    previous_df = table.read()
    table.upsert(
        frame("k int, v string", [(1, "new"), (4, "added")]), remove=frame("k int", [2])
    )
    assert_rows(table.read(), [(1, "new"), (3, "same"), (4, "added")])
    assert_rows(previous_df, [(1, "old"), (2, "gone"), (3, "same")])


def test_read_starts_from_latest_snapshot(spark, frame, output, monkeypatch):
    monkeypatch.setattr("modelkeel.sources.upserts.SNAPSHOT_EVERY", 3)
    table = UpsertTable(spark, output, ["k"])
    table.upsert(frame("k int, v int", [(None, 0), (7, 0), (8, 0), (9, 0)]))
    for version in (2, 3, 4):
        table.upsert(
            frame("k int, v int", [(1, version)]), remove=frame("k int", [version + 6])
        )
    assert table.changes() == [3, 4]
    assert_rows(table.read(), [(None, 0), (7, 0), (1, 4)])


def test_journal_retains_committed_batches_after_failure(spark, output):
    df, batch_sizes = spark.range(400), []

    def fail_on_second_batch(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df.withColumn(
            "run", F.expr(f"if({len(batch_sizes)} = 1, 1, raise_error('stop'))")
        )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|TASK_WRITE_FAILED"):
        run_with_journal(df, fail_on_second_batch, output)
    resumed = run_with_journal(
        df, lambda batch_df: batch_df.withColumn("run", F.lit(2)), output
    )
    assert_rows(
        resumed.groupBy("run").count(), [(1, batch_sizes[0]), (2, 400 - batch_sizes[0])]
    )


def test_rerun_overwrites_one_signal_and_manifest_lists_all_signals(frame, output):
    def publish(signal, rows):
        schema = "metric_name string, node string, model string, metric_value int, breached boolean"
        reports.publish_signal(frame(schema, rows), output, signal, "node", "model")

    publish("usage", [("stale", "n", None, 0, True)])
    publish("drift", [])
    publish("usage", [("calls", "n", None, 3, False), ("calls", "n", "m", 2, True)])
    group = {"name": "n", "value": 3, "dimensions": [{"name": "m", "value": 2}]}
    expected = {"signal": "usage", "metric": {"name": "calls", "group": group}}
    assert read_json_lines(f"{output}/signals/usage") == [expected]
    assert [alert["model"] for alert in read_json_lines(f"{output}/alerts/usage")] == [
        "m"
    ]
    manifest = json.loads(Path(output, "manifest.json").read_text())
    assert manifest == {"signals": {"drift": "signals/drift", "usage": "signals/usage"}}


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [workspace.get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )


@pytest.mark.parametrize(("tasks", "expected"), [(None, 4), (2, 2)])
def test_journal_repartitions_single_partition_to_task_limit(
    spark, output, tasks, expected
):
    def add_partition_id(batch_df):
        return batch_df.withColumn("task", F.spark_partition_id())

    actual = run_with_journal(
        spark.range(300, numPartitions=1), add_partition_id, output, tasks=tasks
    )
    assert (actual.count(), actual.select("task").distinct().count()) == (300, expected)


def test_database_round_trips_long_text(spark, frame, output):
    rows = [("short", "é" * 50_000)]
    df = frame("name string, body string", rows)
    database = get_configured_database(spark, output)
    database.write(df, "notes", infer_varchar_column_types(df))
    assert_rows(database.read(spark, "SELECT * FROM notes"), rows)


@pytest.mark.parametrize("scheme", ["file:", "file://"])
def test_embedded_database_accepts_file_uri(spark, frame, output, scheme):
    rows = [(1, "é")]
    database = get_configured_database(spark, scheme + output)
    database.write(frame("id bigint, name string", rows), "things")
    assert_rows(database.read(spark, "SELECT * FROM things"), rows)
    assert Path(output, "data").is_dir()
