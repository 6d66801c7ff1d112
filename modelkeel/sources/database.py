"""Parallel JDBC reads and writes for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import quote_identifier
from modelkeel.sources.filesystem import Folder

URL_CONFIG_KEY = "spark.modelkeel.database.url"

_MAX_VARCHAR_BYTES = 4000


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark's JDBC options, such as user and password."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def write(self, df: DataFrame, table: str, column_types: str | None = None) -> None:
        """Overwrite a table using at most ``connections`` connections.

        Creates the table if it does not exist, using the ``column_types`` DDL if provided.
        """
        writer = df.write.format("jdbc").mode("overwrite")
        writer = writer.options(
            truncate=True, batchsize=10_000, numPartitions=self.connections
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save(url=self.url, dbtable=table, **self.options)

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect.

        ``split_by`` is the partition column: a numeric, date or timestamp column of the result,
        quoted as the database requires. Each connection fetches one range of its values. If it
        is omitted, a single connection fetches all rows.
        """
        subquery = f"({query}) result_rows"
        partition_options = {}
        if split_by:
            bounds_query = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {subquery}) bounds"
            lower, upper = self._load(spark, bounds_query).first()
            if lower is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower,
                    "upperBound": upper,
                }
        return self._load(
            spark, subquery, numPartitions=self.connections, **partition_options
        )

    def _load(self, spark: SparkSession, table: str, **options: object) -> DataFrame:
        reader = spark.read.format("jdbc").options(fetchsize=10_000, **options)
        return reader.load(url=self.url, dbtable=table, **self.options)


def infer_varchar_column_types(df: DataFrame) -> str:
    """Return ``varchar`` DDL for string columns whose values fit a portable ``varchar`` size.

    Longer columns are omitted and default to the database's unbounded text type.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    max_sizes = df.agg(
        F.count("*"), *(F.max(F.octet_length(name)) for name in string_columns)
    ).first()[1:]
    varchar_columns = (
        name
        for name, size in zip(string_columns, max_sizes, strict=True)
        if (size or 0) <= _MAX_VARCHAR_BYTES
    )
    return ", ".join(
        f"{quote_identifier(name)} varchar({_MAX_VARCHAR_BYTES})"
        for name in varchar_columns
    )


def get_configured_database(spark: SparkSession, derby_path: str) -> Database:
    """Return the database configured by ``spark.modelkeel.database.url``.

    If it is unset, local sessions fall back to an embedded Derby database in ``derby_path``.
    Only one process can open an embedded database, so the setting is required on a cluster.
    """
    url = spark.conf.get(URL_CONFIG_KEY, None)
    if url:
        return Database(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InvalidInputError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach."
        )
    derby_home = Folder(spark, derby_path)
    derby_home.create()
    # The qualified URI has one slash after the scheme; Derby parses "//" as a server address.
    local_path = derby_home.uri.removeprefix("file:")
    # Derby writes its log to the working directory by default.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{local_path}/derby.log")
    # Derby serializes writes, so more connections would only block executor cores.
    return Database(f"jdbc:derby:{local_path}/data;create=true", connections=2)
