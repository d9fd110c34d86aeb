"""Neighbour lookups along each ticker's quote sequence without ticker-wide windows.

A window partitioned by ticker alone puts a ticker's whole history in one
task, and one ticker may hold a large share of all quotes.  Here the window
is partitioned by (ticker, time bucket) instead; the first and last rows of
each bucket take their outside neighbour from a per-bucket summary, whose
window per ticker has one row per bucket (bounded by the calendar).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (series may have a NULL topic)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def neighbours(rows: DataFrame, value: str = "price", unit: str = "minute",
               partition: tuple = ("ticker",), order: tuple = ("ts", "quote_id")) -> DataFrame:
    """Add ``prev_<value>`` and ``next_<value>``: the value of the previous and
    next row of the same partition in ``order`` (NULL at the ends).

    ``order`` must identify rows uniquely within a partition; its first
    column is a timestamp that sets the bucket.
    """
    part = list(partition)
    o = [F.col(c) for c in order]
    key = F.struct(*o)
    q = rows.withColumn("_b", F.date_trunc(unit, order[0]))
    w = Window.partitionBy(*part, "_b").orderBy(*o)
    q = q.select("*",
                 F.lag(value).over(w).alias("_p"), F.lead(value).over(w).alias("_n"),
                 F.lag(F.lit(1)).over(w).isNull().alias("_first"),
                 F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    summary = q.groupBy(*part, "_b").agg(F.min_by(value, key).alias("_bf"), F.max_by(value, key).alias("_bl"))
    ws = Window.partitionBy(*part).orderBy("_b")
    summary = summary.select(*part, "_b", F.lag("_bl").over(ws).alias("_pb"), F.lead("_bf").over(ws).alias("_nb"))
    out = _null_safe_join(q, summary, [*part, "_b"])
    return out.select(
        *rows.columns,
        F.when(F.col("_first"), F.col("_pb")).otherwise(F.col("_p")).alias(f"prev_{value}"),
        F.when(F.col("_last"), F.col("_nb")).otherwise(F.col("_n")).alias(f"next_{value}"))


def running_count(rows: DataFrame, flag: str, name: str, unit: str = "day",
                  partition: tuple = ("ticker",), order: tuple = ("ts",)) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including
    each row, per partition in ``order``, computed per (partition, bucket)
    plus the counts of earlier buckets."""
    part = list(partition)
    o = [F.col(c) for c in order]
    q = rows.withColumn("_b", F.date_trunc(unit, order[0]))
    w = Window.partitionBy(*part, "_b").orderBy(*o).rowsBetween(Window.unboundedPreceding, 0)
    q = q.withColumn("_local", F.sum(F.col(flag).cast("long")).over(w))
    per_bucket = q.groupBy(*part, "_b").agg(F.sum(F.col(flag).cast("long")).alias("_c"))
    ws = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*part, "_b", F.coalesce(F.sum("_c").over(ws), F.lit(0)).alias("_before"))
    out = _null_safe_join(q, per_bucket, [*part, "_b"])
    return out.select(*rows.columns, (F.col("_before") + F.col("_local")).alias(name))


def largest_gap(points: DataFrame, group: list, ts: str = "ts", unit: str = "minute") -> DataFrame:
    """Largest difference between consecutive times per group, and its earliest start.

    Returns (group..., max_gap_seconds, gap_start).  Gaps inside a bucket
    (a minute by default) come from a window over (group, bucket); gaps
    across buckets from the per-bucket first and last times, so no window
    spans a whole group.
    """
    g = [F.col(c) for c in group]
    p = points.select(*g, F.col(ts).alias("_t")).withColumn("_b", F.date_trunc(unit, "_t"))
    w = Window.partitionBy(*group, "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    inner = p.select(*group, "_b", prev.alias("_s"), F.col("_t").alias("_e")).filter(F.col("_s").isNotNull())
    spans = p.groupBy(*group, "_b").agg(F.min("_t").alias("_bf"), F.max("_t").alias("_bl"))
    ws = Window.partitionBy(*group).orderBy("_b")
    across = (spans.select(*group, "_b", F.lag("_bl").over(ws).alias("_s"), F.col("_bf").alias("_e"))
              .filter(F.col("_s").isNotNull()))
    gaps = inner.unionByName(across).withColumn(
        "_g", (F.unix_micros("_e") - F.unix_micros("_s")) / 1e6)
    best = F.max_by(F.struct("_g", "_s"), F.struct(F.col("_g"), F.negate(F.unix_micros("_s"))))
    return (gaps.groupBy(*group).agg(best.alias("_m"))
            .select(*group, F.col("_m._g").alias("max_gap_seconds"), F.col("_m._s").alias("gap_start")))
