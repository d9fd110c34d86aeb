"""Batch reads of the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotesense import schemas
from quotesense.session import use_utc, work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``companies``, ``quote_ticks``, ...) from ``data_dir``.

    The schema is fixed, so a renamed or retyped column fails loudly instead of
    being inferred into something else.  Column pruning and filters reach the
    Parquet scan.
    """
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    For a small table made from a large one that a job reads several times.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_batch(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Load a feed from files of any supported format with an explicit schema."""
    use_utc(spark)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if fmt == "avro":
        fmt = "org.apache.spark.sql.avro.AvroFileFormat"
    return reader.format(fmt).load(path)


class Feeds:
    """Lazy access to the stored tables of one data folder.

    ``Feeds(spark, path).quote_ticks`` reads ``quote_ticks.parquet`` from the
    folder with its fixed schema; each table is read at most once per object.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def register_views(spark: SparkSession, data_dir: str) -> list:
    """Register every stored table of ``data_dir`` as a temporary view under its name."""
    names = []
    for name in schemas.TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, data_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ad hoc SQL over the stored feeds, with named parameters (``:name``) bound from ``args``."""
    register_views(spark, data_dir)
    return spark.sql(sql, args or {})
