"""Jobs that write LSH or cell-based (IVF) vector indexes and search them in later runs."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import NoDataError
from modelkeel.functions.hyperplanes import LshConfig
from modelkeel.functions.vectors import is_valid_vector, to_matrix
from modelkeel.operators.core.frames import run_concurrently, create_literal_table
from modelkeel.operators.core.guards import guard_row_loss, require_columns
from modelkeel.operators.retrieval import hashed_search
from modelkeel.operators.retrieval.cells import CellIndex, build_cell_index
from modelkeel.operators.retrieval.hashed_search import LshIndex
from modelkeel.operators.retrieval.images import ImageEmbedder, image_embedding
from modelkeel.operators.retrieval.search import search_cells
from modelkeel.sources.files import read_files
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import store, write_jsonl
from modelkeel.workspace import pin

HASHING_CONFIG_FILE = "hashing.json"


def write_index(
    passages: DataFrame,
    path: str,
    by: Sequence[str] = (),
    hashing: LshConfig = LshConfig(),
) -> LshIndex:
    """Build an LSH index from ``id`` and ``vector`` and write its ``entries`` and ``scopes``."""
    require_columns(passages, ["id", "vector", *by], "the passages")
    spark = passages.sparkSession
    index = hashed_search.build_index(passages, by, hashing)
    tables = run_concurrently(
        spark,
        partial(store, index.entries, f"{path}/entries"),
        partial(store, index.scopes, f"{path}/scopes"),
    )
    Folder(spark, path).write_json(HASHING_CONFIG_FILE, hashing._asdict())
    return LshIndex(*tables, hashing)


def read_index(spark: SparkSession, path: str) -> LshIndex:
    """Load an index written by `write_index` without recomputing its hashes."""
    folder = Folder(spark, path)
    if HASHING_CONFIG_FILE not in folder.entries() or not {"entries", "scopes"} <= {
        *folder.completed()
    }:
        raise NoDataError(f"There is no complete index at {path}.")
    tables = (spark.read.parquet(f"{path}/{name}") for name in ("entries", "scopes"))
    return LshIndex(*tables, LshConfig(**folder.read_json(HASHING_CONFIG_FILE)))


def link_passages(
    spark: SparkSession, path: str, output: str, k: int = 10, recall: float = 0.9
) -> DataFrame:
    """Write each indexed passage's ``k`` approximate nearest neighbors within its scope."""
    return store(
        hashed_search.link_neighbors(read_index(spark, path), k, recall), output
    )


def write_cell_index(passages: DataFrame, path: str, seed: int = 0) -> CellIndex:
    """Build a cell index from ``id`` and ``vector`` and write its ``entries`` and ``centres``.

    Unlike an LSH index, it has no scopes, and a search shuffles each passage to only one cell.
    """
    require_columns(passages, ["id", "vector"], "the passages")
    spark = passages.sparkSession
    index = build_cell_index(passages, seed)
    centroids = create_literal_table(
        spark, enumerate(index.centres), "cell long, centre array<double>"
    )
    entries, _ = run_concurrently(
        spark,
        partial(store, index.entries, f"{path}/entries"),
        partial(store, centroids, f"{path}/centres"),
    )
    return index._replace(entries=entries)


def read_cell_index(spark: SparkSession, path: str) -> CellIndex:
    """Load an index written by `write_cell_index`, collecting only the centroids to the driver."""
    if not {"entries", "centres"} <= {*Folder(spark, path).completed()}:
        raise NoDataError(f"There is no complete index of cells at {path}.")
    arrow_centroids = (
        spark.read.parquet(f"{path}/centres").toArrow().sort_by("cell")["centre"]
    )
    centroids = (
        to_matrix(arrow_centroids.combine_chunks())
        if len(arrow_centroids)
        else np.empty((0, 0))
    )
    return CellIndex(spark.read.parquet(f"{path}/entries"), centroids)


def find_passages(
    queries: DataFrame, path: str, output: str, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Search a stored cell index and write each query's ``k`` approximate nearest passages.

    Queries need ``id`` and ``vector`` columns. Vectors that are invalid or do not match the index
    dimension get no results, and the job fails if there are too many of them.
    """
    require_columns(queries, ["id", "vector"], "the queries")
    index = read_cell_index(queries.sparkSession, path)
    if len(index.centres):
        is_valid = is_valid_vector("vector", index.centres.shape[1]).eqNullSafe(True)
        queries = guard_row_loss(
            queries, is_valid, "have no vector like those of the index"
        )
    return store(search_cells(queries, index, k, recall), output)


def index_images(
    spark: SparkSession,
    image_dir: str,
    output: str,
    embedder: ImageEmbedder,
    metadata: DataFrame | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Embed the files under ``image_dir`` and write embeddings and metadata to ``images``.

    Also writes an LSH index of the embeddings to ``output``. ``metadata`` must have one row per
    ``path``. Images that the embedder rejects, or that are listed in ``metadata`` but empty or
    missing, go to ``failures`` instead. Returns all images with their ``status``; indexed rows are
    read back from storage.
    """
    embedding_result = image_embedding("content", embedder, batch_size).alias("outcome")
    images = (
        read_files(spark, image_dir)
        .select("path", embedding_result)
        .select("path", "outcome.*")
    )
    if metadata is not None:
        require_columns(metadata, ["path"], "the metadata")
        images = metadata.join(images, "path", "full")
    images = pin(images.hint("rebalance"))
    errors_df = images.filter("embedding IS NULL").fillna(
        {"error": "The file is empty or missing."}
    )
    indexed_df = store(
        images.filter("embedding IS NOT NULL").drop("error"), f"{output}/images"
    )
    run_concurrently(
        spark,
        partial(
            write_index,
            indexed_df.selectExpr("path AS id", "embedding AS vector"),
            output,
        ),
        partial(write_jsonl, errors_df.select("path", "error"), f"{output}/failures"),
    )
    failed_df = errors_df.drop("error").withColumn("status", F.lit("failed"))
    return indexed_df.withColumn("status", F.lit("indexed")).unionByName(failed_df)
