"""General operations on benchmark records: dropping, reshaping and fingerprinting."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.functions.columns import all_of
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.core.ordering import with_position

_OUTPUT_BATCH_SIZE = 1000


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, an empty string or an empty list in any of the columns."""
    require_columns(df, columns)

    def is_filled(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, ArrayType | MapType):
            return F.size(name) > 0
        return (
            F.col(name) != ""
            if isinstance(data_type, StringType)
            else F.isnotnull(name)
        )

    return df.where(all_of(map(is_filled, columns)))


def process_records(
    df: DataFrame, processor: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Run a caller's records-in, records-out function over each partition, as a stream."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for produced in batched(processor(records), _OUTPUT_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(produced), arrow_schema)

    return df.mapInArrow(apply, struct)


def compute_file_fingerprints(
    df: DataFrame, by: Sequence[str], order: str, content: Sequence[str]
) -> DataFrame:
    """Per file, its ``records`` and a SHA-256 ``fingerprint`` of their content and sequence.

    Each record is hashed together with its position and the hashes are added up. A sum can be
    taken in parallel, where feeding one hash record by record could not.
    """
    text = F.to_json(F.struct(*sorted(content)), {"ignoreNullFields": "false"})
    hashed = with_position(
        df.select(*by, order, F.sha2(text, 256).alias("hash")), by, [order]
    )
    placed = hashed.select(
        *by, F.expr("sha2(concat_ws(':', position, hash), 256) AS hash")
    )
    sums = ", ".join(
        f"sum(CAST(conv(substr(hash, {start}, 16), 16, 10) AS decimal(38, 0)))"
        for start in range(1, 64, 16)
    )
    return placed.groupBy(*by).agg(
        F.count("*").alias("records"),
        F.expr(f"sha2(concat_ws(':', count(*), {sums}), 256) AS fingerprint"),
    )
