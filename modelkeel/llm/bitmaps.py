"""A fixed-size Bloom filter for pre-filtering rows before a shuffle.

The filter is blocked: all bits for a key lie in one 64-bit word (Putze, Sanders and Singler 2007),
so each row needs a single lookup. It is implemented using only DataFrame functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName
from modelkeel.workspace import materialize_as_parquet

BITMAP_ROWS = 1 << 16
"""Maximum rows in a bitmap. At 64 words per row, this caps it at 32 MiB for any number of keys.

The false positive rate is about 1% with 25 million keys.
"""

_BITS_PER_KEY = 4


def build_bitmap(keys: DataFrame) -> DataFrame:
    """Build and materialize a Bloom filter of a single-column DataFrame, with a broadcast hint."""
    row_index, word_index, mask = _locate_bits(F.xxhash64(*keys.columns))
    dense_expr = "transform(sequence(0, 63), n -> coalesce(try_element_at(words, n), 0L)) AS _words"
    bitmap = (
        keys.groupBy(row_index.alias("_bitmap_row"), word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_bitmap_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .selectExpr("_bitmap_row", dense_expr)
    )
    return F.broadcast(materialize_as_parquet(bitmap))


def passing(rows: DataFrame, key: ColumnOrName, bitmap: DataFrame) -> DataFrame:
    """Keep rows whose key is in the bitmap, without a shuffle. May include false positives."""
    row_index, word_index, mask = _locate_bits(F.col("_hash"))
    is_set = (row_index == F.col("_bitmap_row")) & (
        F.get("_words", word_index).bitwiseAND(mask) == mask
    )
    return (
        rows.withColumn("_hash", F.xxhash64(key))
        .join(bitmap, is_set, "left_semi")
        .drop("_hash")
    )


def _locate_bits(key_hash: Column) -> tuple[Column, Column, Column]:
    """Derive the bitmap row, word index and bit mask from disjoint bit ranges of a hash."""
    shifted_hashes = (F.shiftright(key_hash, 6 * i) for i in range(_BITS_PER_KEY + 1))
    word_index, *bit_indices = (
        shifted.bitwiseAND(63).cast("int") for shifted in shifted_hashes
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), i) for i in bit_indices
    )
    return (
        F.shiftrightunsigned(key_hash, 32) % BITMAP_ROWS,
        word_index,
        reduce(_bitwise_or, masks),
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
