"""Store a corpus as a single ordered stream of token ids in entropy-coded blocks.

A token files directory contains two Parquet tables, so it works on any storage Spark supports:

``frequencies``
    ``token_id`` and ``frequency``: the frequency table shared by all blocks, built from all tokens.
``blocks``
    One row per block of consecutive whole documents: its ``start`` and ``stop`` stream offsets,
    the documents' ``doc_ids`` and ``lengths``, and the encoded ``payload`` (see `rans`).

Blocks depend only on the frequency table, so they can be written and read in parallel.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName
from modelkeel.llm import rans
from modelkeel.llm.batches import to_list_array, lengths_to_offsets, text_slices
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, sanitize_text
from modelkeel.llm.tokenizing import TextEncoder
from modelkeel.operators.core.frames import create_literal_table
from modelkeel.workspace import make_scratch_path

# Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


class Tokenization(NamedTuple):
    """Settings for converting text to token ids."""

    tokenizer_file: str
    """Path to a ``tokenizers`` JSON file. Only the driver needs access to it."""
    end_id: int
    """The end-of-document token id appended to every document."""
    by_word: bool = False
    """See `TextEncoder`."""


def write_token_files(
    docs: DataFrame,
    path: str,
    config: Tokenization,
    order: Sequence[ColumnOrName] = (),
    block_text_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize every row and write to a new directory, sorted ascending by ``order`` and then id.

    Nulls sort first, and a hash of the text breaks ties. Duplicate rows are preserved. Null or
    empty text produces only the end-of-document token. A block ends with the document that reaches
    ``block_text_bytes``, regardless of its length. Each stage holds several copies of a block, so
    this setting determines executor memory usage. Empty input produces files with no blocks. Other
    columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    sort_columns = {f"rank_{i}": column for i, column in enumerate(order)}
    sorted_df = (
        keyed(docs, id_column, text_column, **sort_columns)
        .repartitionByRange(*sort_columns, *ROW_KEY_COLUMNS)
        .sortWithinPartitions(*sort_columns, *ROW_KEY_COLUMNS)
        .select("id", sanitize_text("text").alias("text"))
    )
    raw_blocks, token_dtype = _build_uncompressed_blocks(
        sorted_df, config, block_text_bytes
    )
    token_counts_df = raw_blocks.select(
        F.inline(F.arrays_zip("token_ids", "token_counts"))
    )
    counts = _collect_by_token_id(
        token_counts_df.groupBy("token_ids").sum("token_counts")
    )
    frequencies = rans.normalize_frequencies(counts)
    sizes = sorted(raw_blocks.groupBy("partition").max("stop").collect())
    starts = lengths_to_offsets(np.array([size for _, size in sizes])).tolist()
    partition_offsets = {
        row.partition: start for row, start in zip(sizes, starts, strict=False)
    }

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(frequencies)
        for block in _iter_single_row_batches(batches):
            offset = partition_offsets[block["partition"][0].as_py()]
            ids = np.frombuffer(block["payload"][0].as_buffer(), token_dtype)
            bounds = {
                name: [block[name][0].as_py() + offset] for name in ("start", "stop")
            }
            doc_index = {name: block[name] for name in ("doc_ids", "lengths")}
            yield pa.record_batch(
                bounds | doc_index | {"payload": [rans.encode_block(ids, table)]}
            )

    columns = ["start", "stop", "doc_ids", "lengths", "payload"]
    blocks = raw_blocks.select("partition", *columns).mapInArrow(
        compress, raw_blocks.select(columns).schema
    )
    blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{path}/blocks", compression="none"
    )
    frequencies_df = create_literal_table(
        spark, enumerate(frequencies.tolist()), "token_id int, frequency int"
    )
    frequencies_df.coalesce(1).write.parquet(f"{path}/frequencies")


def stored_order() -> list[Column]:
    """Return an ``order`` that preserves Spark's write order for data read directly from files."""
    file_name = F.input_file_name()
    return [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    stop: int = 2**63 - 1,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the documents whose start offset is in ``[start, stop)``, or all of them by default.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``: an array or, with ``as_bytes``,
    little-endian unsigned 32-bit integers. Blocks outside the range are skipped, and decoding
    within a block starts at the nearest checkpoint. Corrupt data raises `rans.CorruptBlockError`.
    """
    frequencies = _collect_by_token_id(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.parquet(f"{path}/blocks")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(frequencies)
        for block in _iter_single_row_batches(batches):
            lengths = block["lengths"].flatten().to_numpy()
            offsets = lengths_to_offsets(lengths)
            starts = block["start"][0].as_py() + offsets[:-1]
            first, last = np.searchsorted(starts, [start, stop])
            ids = rans.decode_block(
                block["payload"][0].as_py(), table, *offsets[[first, last]]
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].flatten()[first:last],
                    "start": starts[first:last],
                    "n_tokens": lengths[first:last],
                    "token_ids": _split_ids_by_document(
                        ids, lengths[first:last], as_bytes
                    ),
                }
            )

    doc_id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    token_ids_type = "binary" if as_bytes else "array<int>"
    return blocks.filter((F.col("start") < stop) & (F.col("stop") > start)).mapInArrow(
        decompress,
        f"doc_id {doc_id_type}, start long, n_tokens long, token_ids {token_ids_type}",
    )


def _build_uncompressed_blocks(
    sorted_df: DataFrame, config: Tokenization, block_text_bytes: int
) -> tuple[DataFrame, np.dtype]:
    """Return uncompressed blocks with partition-relative offsets, and the token id dtype.

    The blocks are materialized because the frequency table needs a full pass before any block can
    be compressed. This also keeps the partition ranges stable if an executor is lost later.
    """
    spark = sorted_df.sparkSession
    _, end_id, by_word = config
    definition = Path(config.tokenizer_file).read_text(encoding="utf-8")
    token_dtype = np.min_scalar_type(
        max(TextEncoder(definition, by_word).largest_id, end_id)
    )
    tokenizer_bc = spark.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"], by_word
            )
        start = 0
        for batch in batches:
            for block_slice in text_slices(batch["text"], block_text_bytes):
                ids, lengths = tokenizer_bc.value["encoder"].encode(
                    batch["text"][block_slice]
                )
                ids = np.insert(ids.astype(token_dtype), np.cumsum(lengths), end_id)
                counts = np.bincount(ids)
                list_columns = {
                    "doc_ids": batch["id"][block_slice],
                    "lengths": lengths + 1,
                    "token_ids": np.flatnonzero(counts),
                    "token_counts": counts[counts > 0],
                }
                yield pa.record_batch(
                    {
                        "partition": [TaskContext.get().partitionId()],
                        "start": [start],
                        "stop": [start + len(ids)],
                        "payload": [ids.tobytes()],
                        **{
                            name: to_list_array(items, [len(items)])
                            for name, items in list_columns.items()
                        },
                    }
                )
                start += len(ids)

    schema = f"""partition long, start long, stop long, payload binary,
        doc_ids array<{sorted_df.schema["id"].dataType.simpleString()}>, lengths array<long>,
        token_ids array<long>, token_counts array<long>"""
    scratch_path = make_scratch_path(spark, "plain-tokens")
    writer = sorted_df.mapInArrow(tokenize, schema).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    )
    writer.parquet(scratch_path, compression="zstd")
    return spark.read.schema(schema).parquet(scratch_path), token_dtype


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into an array indexed by id, bounded by vocabulary size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=-1) + 1, np.int64)
    dense[ids] = values
    return dense


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _split_ids_by_document(
    ids: np.ndarray, lengths: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return to_list_array(ids.view(np.int32), lengths)
    offsets = pa.array(
        ids.itemsize * lengths_to_offsets(lengths), pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )
