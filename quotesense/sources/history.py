"""Date-partitioned history files: the archive the historical reports read.

Rows are partitioned by the UTC date of their event time, so a late row lands
in the partition of its own date, and a reader filtering on a period derives
a partition filter from it: only the dates that can hold the period are
listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.functions.timeparse import utc_datetime
from quotesense.session import use_utc


def with_event_date(df: DataFrame, date_col: str, ts_col: str = "ts") -> DataFrame:
    return df.withColumn(date_col, F.to_date(ts_col))


def write_history(df: DataFrame, path: str, date_col: str, mode: str = "append") -> None:
    """Write rows into ``path`` partitioned by ``date_col`` (Parquet).

    Rows are brought together by date first, in pieces of the advisory size, so
    that each date gets few files.
    """
    df.hint("rebalance", date_col).write.mode(mode).partitionBy(date_col).parquet(path)


def read_history(spark: SparkSession, path: str, schema, date_col: str,
                 start=None, end=None, ts_col: str = "ts") -> DataFrame:
    """Read history for the half-open period [start, end) on ``ts_col``.

    The period becomes a filter on the partition column as well, which Spark
    applies to the folder listing (partition pruning) before any file is
    opened; the exact bound on ``ts`` is pushed into the Parquet scan.
    """
    use_utc(spark)
    df = spark.read.schema(schema).parquet(path)
    start, end = (None if x is None else utc_datetime(x) for x in (start, end))
    if start is not None:
        df = df.filter((F.col(date_col) >= F.lit(start.date())) & (F.col(ts_col) >= F.lit(start)))
    if end is not None:
        df = df.filter((F.col(date_col) <= F.lit(end.date())) & (F.col(ts_col) < F.lit(end)))
    return df
