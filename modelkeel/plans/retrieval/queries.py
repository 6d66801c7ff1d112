"""Queries that chunk and index the documents in ``stored_files`` and search ``eval_vectors``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel import stand_ins
from modelkeel.jobs import cited_answers, indexing, neighbors, qa_generation
from modelkeel.operators.retrieval import search
from modelkeel.operators.retrieval.chunks import LinkSettings, parse_and_chunk_documents
from modelkeel.plans.tables import load, load_distinct, load_vectors
from modelkeel.sources.files import write_files
from modelkeel.sources.tables import read_table, write_jsonl
from modelkeel.workspace import make_scratch_path

_LINKS = LinkSettings("https://docs.example.test/")
_WAREHOUSE_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "part",
    "supplier",
    "nation",
    "region",
)


def crack_and_chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v2 document export to a directory and split its files into titled chunks."""
    scratch_dir = make_scratch_path(spark, "documents")
    write_files(_load_export(spark, data_dir, "v2"), f"{scratch_dir}/files")
    return indexing.chunk_folder(
        spark, f"{scratch_dir}/files", f"{scratch_dir}/chunks", _LINKS
    )


def refresh_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the v1 document export, then refresh incrementally from v2, embedding only new text."""
    index_path = make_scratch_path(spark, "vector-index")
    embedder = stand_ins.hashing_embedder
    indexing.refresh_index(_load_export(spark, data_dir, "v1"), index_path, embedder)
    return indexing.refresh_index(
        _load_export(spark, data_dir, "v2"), index_path, embedder
    )


def table_context_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a description of each warehouse column as context for a database assistant."""
    tables = {name: load(spark, data_dir, name) for name in _WAREHOUSE_TABLES}
    return indexing.write_table_context(
        tables, make_scratch_path(spark, "table-context")
    )


def generate_qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a model to generate QA pairs in four styles from 100 chunks sampled across documents."""
    chunks = parse_and_chunk_documents(_load_export(spark, data_dir, "v2"))
    output_path = make_scratch_path(spark, "qa-pairs")
    return qa_generation.generate_qa_pairs(
        chunks, output_path, stand_ins.extractive_writer
    )


def answer_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged question from the three nearest chunks in its index's document folder."""
    answers = cited_answers.answer_questions(
        parse_and_chunk_documents(_load_export(spark, data_dir, "v2"), _LINKS),
        load_distinct(spark, data_dir, "judged_answers").select(
            "trace_id", "index_id", "question"
        ),
        make_scratch_path(spark, "answers"),
        stand_ins.counting_embedder,
        stand_ins.hashing_chat,
        key="trace_id",
        folder="index_id",
    )
    hit_count = F.size("chunk_ids").alias("hits")
    return answers.select("trace_id", hit_count, "chunk_ids", "cosines", "answer")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top 10 passages within its corpus by exact nearest neighbor search."""
    return search.exact_search(
        *_load_queries_and_passages(spark, data_dir), k=10, by=["corpus"]
    )


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top 10 passages across corpora by approximate nearest neighbor search."""
    return search.approximate_search(*_load_queries_and_passages(spark, data_dir), k=10)


def search_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cell index of all passages and search it for each query's approximate top 10."""
    scratch_dir = make_scratch_path(spark, "stored-cells")
    queries, passages = _load_queries_and_passages(spark, data_dir)
    neighbors.write_cell_index(passages, f"{scratch_dir}/index")
    return neighbors.find_passages(
        queries, f"{scratch_dir}/index", f"{scratch_dir}/hits", k=10
    )


def related_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a hashed index and link each passage to 10 approximate neighbors in its corpus."""
    scratch_dir = make_scratch_path(spark, "related-passages")
    neighbors.write_index(
        load_vectors(spark, data_dir, "passage"), f"{scratch_dir}/index", ["corpus"]
    )
    return neighbors.link_passages(
        spark, f"{scratch_dir}/index", f"{scratch_dir}/links", k=10
    )


def index_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images and their metadata to a directory and build an embedding index from it."""
    images = load(spark, data_dir, "stored_files").filter(
        F.col("path").startswith("images/")
    )
    scratch_dir = make_scratch_path(spark, "image-index")
    source_metadata = images.select("path", "license", "captions")
    write_files(images, f"{scratch_dir}/files")
    write_jsonl(source_metadata, f"{scratch_dir}/metadata")
    metadata = read_table(
        spark, f"{scratch_dir}/metadata", "jsonl", source_metadata.schema, "ignore"
    )
    indexed = neighbors.index_images(
        spark,
        f"{scratch_dir}/files",
        f"{scratch_dir}/index",
        stand_ins.byte_share_embedder,
        metadata,
    )
    return indexed.select("path", "status", "license", "captions", "embedding")


def rerank_and_build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each query's logged hits from multiple indexes and format the top three as context."""
    eval_vectors = load(spark, data_dir, "eval_vectors")
    queries = eval_vectors.filter("kind = 'query'").selectExpr(
        "text_id AS query_id", "hits"
    )
    hits = queries.select("query_id", F.inline("hits")).withColumnRenamed(
        "text_id", "passage_id"
    )
    passages = eval_vectors.filter("kind = 'passage'").selectExpr(
        "text_id AS passage_id", "content"
    )
    return search.build_context(queries.drop("hits"), search.rerank(hits, passages, 3))


def _load_export(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    prefix = f"docs/{version}/"
    files = load(spark, data_dir, "stored_files").filter(
        F.col("path").startswith(prefix)
    )
    return files.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("path"), "content"
    )


def _load_queries_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_vectors(spark, data_dir, "query"), load_vectors(
        spark, data_dir, "passage"
    )
