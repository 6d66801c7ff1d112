"""Jobs that chunk documents and tables, and maintain a vector index of the chunks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import NoDataError
from modelkeel.functions.text import has_text, decode_utf8
from modelkeel.operators.core.frames import create_literal_table
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.retrieval import search
from modelkeel.operators.retrieval.chunks import (
    ChunkingSettings,
    Embedder,
    LinkSettings,
    parse_and_chunk_documents,
    describe_tables,
    embedding_of,
    split_into_chunks,
)
from modelkeel.sources.files import read_files
from modelkeel.sources.tables import store
from modelkeel.sources.upserts import UpsertTable
from modelkeel.workspace import pin

INDEX_SCHEMA = (
    "chunk_id string, content_hash string, content string, embedding array<float>"
)
EMBEDDING_BATCH = 100


def chunk_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    links: LinkSettings = LinkSettings(),
    name_pattern: str = "*",
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Chunk and write the documents under ``folder`` whose file names match a glob pattern."""
    chunks = parse_and_chunk_documents(
        read_files(spark, folder, name_pattern), links, chunking
    )
    # Rebalance to avoid many tiny output files: Spark reads only a few dozen small files per task.
    return store(chunks.hint("rebalance"), output)


def write_table_context(tables: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write one chunk per table column as grounding context for a database Q&A assistant."""
    return store(describe_tables(tables), output)


def open_index(spark: SparkSession, path: str) -> UpsertTable:
    """Open the vector index at ``path``, whose rows follow `INDEX_SCHEMA`."""
    return UpsertTable(spark, path, ["chunk_id"])


def refresh_index(
    files: DataFrame,
    path: str,
    embedder: Embedder,
    chunking: ChunkingSettings = ChunkingSettings(),
    batch_size: int = EMBEDDING_BATCH,
) -> DataFrame:
    """Sync the index with the chunks of a full snapshot of ``(path, content)`` files.

    Texts are deduplicated and embedded only if the index has no vector for them. Only changed
    chunks are written, in a single upsert. Returns each chunk's ``action`` and ``embedded`` flag.
    """
    spark = files.sparkSession
    index = open_index(spark, path)
    is_new = not index.changes()
    existing = create_literal_table(spark, [], INDEX_SCHEMA) if is_new else index.read()
    diff = pin(_diff_chunks(_chunk_raw_files(files, chunking), existing))
    upserts = diff.filter("action IN ('added', 'updated')")
    texts = upserts.select("content_hash", "content").dropDuplicates(["content_hash"])
    reused_vectors = join_per_key(existing, texts, ["content_hash"], "left_semi")
    reused_vectors = reused_vectors.dropDuplicates(["content_hash"])
    new_vectors = pin(
        texts.join(reused_vectors, "content_hash", "left_anti").select(
            "content_hash",
            embedding_of("content", embedder, batch_size).alias("embedding"),
        )
    )
    if is_new or not diff.filter("action != 'unchanged'").isEmpty():
        vectors = new_vectors.unionByName(reused_vectors.select(new_vectors.columns))
        index.upsert(
            upserts.join(vectors, "content_hash").select(existing.columns),
            remove=diff.filter("action = 'deleted'"),
        )
    return (
        diff.join(
            new_vectors.selectExpr("content_hash", "true AS embedded"),
            "content_hash",
            "left",
        )
        .join(index.read().select("chunk_id", "embedding"), "chunk_id", "left")
        .fillna({"embedded": False})
        .select("chunk_id", "action", "content_hash", "embedded", "embedding")
    )


def search_index(
    questions: DataFrame,
    path: str,
    output: str,
    embedder: Embedder,
    k: int,
    exact: bool = False,
) -> DataFrame:
    """Retrieve the ``k`` nearest chunks for each ``question`` and write them as its context.

    ``query_id`` must be unique, and the embedder must match the one used to build the index.
    """
    require_columns(questions, ["query_id", "question"], "the questions")
    chunks = open_index(questions.sparkSession, path).read()
    if chunks is None:
        raise NoDataError(f"There is no index at {path}.")
    vector = embedding_of("question", embedder, EMBEDDING_BATCH).alias("vector")
    queries = pin(
        questions.filter(has_text("question")).select(
            F.col("query_id").alias("id"), vector
        )
    )
    search_fn = search.exact_search if exact else search.approximate_search
    hits = search_fn(
        queries, chunks.selectExpr("chunk_id AS id", "embedding AS vector"), k
    )
    ranked = hits.withColumnRenamed("cosine", "score").join(
        chunks.selectExpr("chunk_id AS passage_id", "content"), "passage_id"
    )
    return store(search.build_context(questions, ranked), output)


def _chunk_raw_files(files: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    documents = files.filter(chunking.accepts("path"))
    return split_into_chunks(
        documents, ["path"], decode_utf8("content"), chunking
    ).selectExpr(
        "concat_ws('#', path, chunk_no) AS chunk_id",
        "sha2(content, 256) AS new_hash",
        "content",
    )


def _diff_chunks(chunks: DataFrame, existing: DataFrame) -> DataFrame:
    old_hashes = existing.selectExpr("chunk_id", "content_hash AS old_hash")
    return chunks.join(old_hashes, "chunk_id", "full").selectExpr(
        "chunk_id",
        """CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'deleted'
                WHEN new_hash = old_hash THEN 'unchanged' ELSE 'updated' END AS action""",
        "coalesce(new_hash, old_hash) AS content_hash",
        "if(new_hash = old_hash, NULL, content) AS content",
    )
