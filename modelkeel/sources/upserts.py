"""A keyed, merge-on-read Parquet table that stores upserts as append-only change folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.operators.core.frames import union_all
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.tables import write_table

SNAPSHOT_EVERY = 16


class UpsertTable:
    """A table with one ``change=N`` folder per version; reads return the latest row for each key.

    A version is committed once Spark marks its folder complete. An interrupted run therefore leaves
    the table unchanged, and the next run overwrites the partial output. Concurrent writers are not
    supported.

    Versions that are multiples of `SNAPSHOT_EVERY` are full snapshots, so a read never merges more
    than that many folders. Versions before the latest snapshot may be expired.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)

    def changes(self) -> list[int]:
        """Return the committed versions from the latest snapshot onward, in ascending order."""
        folders = Folder(self._spark, self._path).completed("change=*")
        versions = sorted(int(folder.removeprefix("change=")) for folder in folders)
        return [
            v for v in versions if v // SNAPSHOT_EVERY == versions[-1] // SNAPSHOT_EVERY
        ]

    def read(self) -> DataFrame | None:
        """Return the current rows, isolated from later upserts, or None before the first commit."""
        paths = [f"{self._path}/change={version}" for version in self.changes()]
        if not paths:
            return None
        df = self._spark.read.option("basePath", self._path).parquet(*paths)
        if len(paths) > 1:
            df = top_per_group(df, self._keys, [F.desc("change")], 1, "_recency")
        return df.filter("NOT _removed").drop("change", "_recency", "_removed")

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Atomically upsert ``df`` (one row per key) and delete the keys in ``remove``."""
        change_dfs = [df.withColumn("_removed", F.lit(False))]
        if remove is not None:
            change_dfs.append(remove.select(*self._keys, F.lit(True).alias("_removed")))
        version = max(self.changes(), default=0) + 1
        if version % SNAPSHOT_EVERY == 0:
            unchanged_df = join_per_key(
                self.read(), union_all(change_dfs), self._keys, "left_anti"
            )
            change_dfs.append(unchanged_df.withColumn("_removed", F.lit(False)))
        write_table(union_all(change_dfs), f"{self._path}/change={version}")
