"""Convert raw documents into token files for language model training.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark``; see `modelkeel.llm.queries`. Each
stage is written to Parquet and read by the next, so losing an executor only recomputes part of one
stage. All stages process untruncated text and return empty output for empty input. All but the last
pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from modelkeel.llm.decontamination import drop_contaminated
from modelkeel.llm.near_duplicates import Similarity, drop_near_duplicates
from modelkeel.llm.queries import export_tokens, mix_to_weights, score_quality
from modelkeel.llm.rows import pack_row, unpack_row
from modelkeel.llm.token_files import stored_order
from modelkeel.plans.tables import load
from modelkeel.session import build_session
from modelkeel.sources.tables import store
from modelkeel.workspace import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if none are labelled.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    scored_df = score_quality(
        _project_operator_inputs(docs, "doc_id", "text"), load(spark, sf_dir, "labels")
    )
    return unpack_row(scored_df.filter("predicted = 1"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Duplicate rows are reduced to one. Null, empty and blank texts never match other documents.
    """
    return drop_near_duplicates(docs, Similarity(threshold=0.8, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word benchmark n-gram or an entire shorter benchmark item.

    Only the text is checked. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, then shuffle them.

    A null source is treated as unlisted, a null size is computed from the text, and duplicate
    rows each get the same number of copies.
    """
    return unpack_row(
        mix_to_weights(
            _project_operator_inputs(docs, "doc_id", "text", "source", "n_chars")
        )
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token IDs in the order set by `mix` and read back one row per document copy.

    Null or empty text produces only the end token. Rows with a null ID are still written.
    """
    return export_tokens(
        docs, path or make_scratch_path(spark, "token-files"), stored_order()
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``; return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    Writes one table per stage and ``token_files`` to ``output_dir``, by default a new shared
    directory. See each operator for edge cases. If a stage drops every row, the result is empty.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"path": f"{output_dir}/token_files"} if stage is write_tokens else {}
        )
        docs = store(stage(spark, docs, sf_dir, **stage_kwargs), f"{output_dir}/{name}")
    return docs


def _project_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and pack the original row to avoid column name collisions."""
    return pack_row(docs, **{name: name for name in columns})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the stages and the token files")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
