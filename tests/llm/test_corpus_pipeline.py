"""Test the corpus pipeline end to end, from documents to token files."""

import pytest

import corpus_pipeline
from modelkeel.llm.token_files import read_token_files
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents, generate_prose
from tests.support import write_standard_table

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long, score string, row string"


def run_stages(spark, frame, data_dir, docs, labels, benchmark_texts):
    """Run the pipeline and return each stage's output rows in file order."""
    rows = [(*row, row[1] and len(row[1]) or None, "mine", "mine") for row in docs]
    frame(SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    write_standard_table(
        data_dir, "labels", [{"doc_id": n, "quality": q} for n, q in labels]
    )
    write_standard_table(
        data_dir,
        "benchmark",
        [{"item_id": 1, "text": text} for text in benchmark_texts],
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    return [
        df.orderBy("_metadata.file_name", "_metadata.row_index").collect()
        for df in stage_dfs
    ]


def test_each_stage_removes_only_expected_documents(spark, frame, tmp_path):
    clean = {n: generate_prose(n, 150, 15) for n in range(100)}
    low_quality = {
        n: generate_prose(n, 150).replace(" ", "### ") for n in range(100, 150)
    }
    duplicates = {200: clean[0], 201: f"{clean[1]} and more"}
    contaminated = {300: f"{generate_prose(300, 135, 15)}\n{generate_prose(999, 15)}"}
    docs = [
        (n, text, f"src{n % 4}")
        for n, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [(n, int(n in clean)) for n in range(10, 140)]
    *stages, tokens = run_stages(
        spark, frame, tmp_path, docs, labels, [generate_prose(999, 30)]
    )

    filtered, deduplicated, decontaminated, mixed = (
        [row.doc_id for row in rows] for rows in stages
    )
    assert sorted(filtered) == [*clean, *duplicates, *contaminated]
    assert (sorted(deduplicated), sorted(decontaminated)) == (
        [*clean, *contaminated],
        [*clean],
    )
    sources = [doc_id % 4 for doc_id in mixed]
    assert set(mixed) < set(decontaminated) and sources.count(0) > 3 * sources.count(3)
    layouts = {(len(row), row.score, row["row"]) for rows in stages for row in rows}
    assert layouts == {(6, "mine", "mine")}
    assert [row.doc_id for row in sorted(tokens, key=lambda row: row.start)] == mixed
    assert read_token_files(spark, f"{tmp_path}/out/token_files").count() == len(mixed)


@pytest.mark.parametrize(
    ("docs", "sizes"), [(make_edge_case_documents(), [11, 9, 9]), ([], [0, 0, 0])]
)
def test_handles_edge_case_rows_and_empty_tables(spark, frame, tmp_path, docs, sizes):
    docs = docs + docs[:1]
    *filtered_counts, mixed_count, tokenized_count = map(
        len, run_stages(spark, frame, tmp_path, docs, [], [])
    )
    assert filtered_counts == sizes and mixed_count == tokenized_count
