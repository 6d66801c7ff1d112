"""Record processors as user-defined table functions (UDTFs) for the DataFrame API and SQL."""

from collections.abc import Iterable, Iterator, Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, UserDefinedTableFunction


class RecordProcessor(Protocol):
    """Maps each record to zero or more rows, independently of other records."""

    def columns(self, input_schema: StructType) -> StructType:
        """Return the output schema for the given input schema. Runs without a Spark session."""

    def expand(self, record: dict) -> Iterable[Mapping[str, Any]]:
        """Return a record's output rows. Structs are passed as dicts; omitted columns are null."""


def expand_records(df: DataFrame, processor: RecordProcessor) -> DataFrame:
    """Apply the processor to every record and return the output rows, without a shuffle."""
    return build_udtf(processor)(df.asTable())


def register_processor(
    spark: SparkSession, name: str, processor: RecordProcessor
) -> None:
    """Register the processor as a UDTF in the session: ``SELECT * FROM name(TABLE(records))``."""
    spark.udtf.register(name, build_udtf(processor))


def build_udtf(processor: RecordProcessor) -> UserDefinedTableFunction:
    """Build a UDTF with one table argument. The processor sets its output schema at analysis time.

    A row with a column that the processor did not declare fails the query, as its value would
    otherwise be silently dropped.
    """

    class Expand:
        @staticmethod
        def analyze(records: AnalyzeArgument) -> AnalyzeResult:
            if not records.isTable:
                raise ValueError("Pass the records as TABLE(...).")
            return AnalyzeResult(processor.columns(records.dataType))

        def __init__(self, analyze_result: AnalyzeResult) -> None:
            self._names = analyze_result.schema.names

        def eval(self, records: Row) -> Iterator[tuple]:
            for row in processor.expand(records.asDict(recursive=True)):
                if undeclared_cols := row.keys() - self._names:
                    raise ValueError(
                        f"Undeclared columns: {', '.join(sorted(undeclared_cols))}."
                    )
                yield tuple(map(row.get, self._names))

    return F.udtf(Expand, useArrow=True)
