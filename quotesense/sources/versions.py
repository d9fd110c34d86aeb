"""Partitioned tables whose partitions are replaced whole, without a moment at which a reader misses rows.

Files of a new version go to a folder of their own.  Only when they are complete does a small log
entry name the partitions they replace, and readers that start later see them.  A reader that has
started goes on with the files it knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A Parquet table at ``path``, partitioned by the column ``part`` of ``schema``.

    The log has one row per version and replaced partition: it grows with the number of
    writes and the partitions they touch, not with the rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, before: int | None = None) -> dict[str, int]:
        """The version that holds each partition now, or held it before version ``before``."""
        try:
            log = self.spark.read.schema("value string, version long").parquet(f"{self.path}/log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        if before is not None:
            log = log.filter(F.col("version") < before)
        return {r.value: r.version for r in log.groupBy("value").agg(F.max("version").alias("version")).collect()}

    def read(self, parts: list | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of some partitions only if ``parts`` names them."""
        held = self.versions(before)
        chosen = held if parts is None else [v for v in map(self._folder_value, parts) if v in held]
        folders = [f"{self.path}/data/version={held[v]}/{self.part}={v}" for v in chosen]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders) \
            .select(*self.schema.names)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Put ``rows`` in the place of all partitions that they have rows in; others stay.

        Writing the same version again, as after a failure, has the same result.
        """
        if version is None:
            version = max(self.versions().values(), default=-1) + 1
        folder = f"{self.path}/data/version={version}"
        rows.select(*self.schema.names).hint("rebalance", self.part).write.mode("overwrite") \
            .partitionBy(self.part).parquet(folder)
        written = [r[0] for r in self._written(folder)]
        self.spark.createDataFrame([(self._folder_value(v),) for v in written], "value string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/log/version={version}")

    def _written(self, folder: str) -> list:
        return self.spark.read.schema(self.schema).parquet(folder).select(self.part).distinct().collect()

    @staticmethod
    def _folder_value(value) -> str:
        return EMPTY_VALUE if value is None else str(value)
