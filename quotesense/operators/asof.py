"""As-of lookups: the last quote of a ticker at or before a given instant.

Spark has no as-of join.  A first pass over the quotes only notes the minutes in
which each ticker traded, which a hash aggregation does within every task.  Each
lookup then belongs to the last such minute that starts before it, and a second
pass keeps the quotes of these minutes and of those just before them.  Only
what is left is sorted, within (ticker, minute), so neither the length of the
history nor a ticker with a large share of all quotes matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesense.sources.tables import stored_once


def _placed(probes: DataFrame, buckets: DataFrame) -> DataFrame:
    """``probes`` with ``bucket``, the last of their ticker's ``buckets`` up to then, and ``earlier``, the one before."""
    by_time = Window.partitionBy("ticker").orderBy("bucket")
    place = F.struct("bucket", F.lag("bucket").over(by_time).alias("earlier"))
    known = buckets.select("ticker", "bucket", place.alias("place"), F.lit(False).alias("asked"))
    asked = probes.select("ticker", "bucket").distinct().select(
        "ticker", "bucket", F.lit(None).cast(known.schema["place"].dataType).alias("place"), F.lit(True).alias("asked"))
    # The window's frame takes in rows of the same bucket, whatever their order.
    found = known.unionByName(asked).withColumn("place", F.last("place", ignorenulls=True).over(by_time))
    return probes.join(found.filter("asked AND place IS NOT NULL"), ["ticker", "bucket"]).select(
        "probe_id", "ticker", "probe_ts", "place.bucket", "place.earlier")


def asof_quotes(probes: DataFrame, quotes: DataFrame, unit: str = "minute") -> DataFrame:
    """For each probe (probe_id, ticker, probe_ts) the last quote with ts <= probe_ts.

    ``quotes`` holds quote_id, ticker, ts and price.  Copies of a quote are
    welcome, as they agree in all of these; quotes without a price don't count.  Order among quotes is
    (ts, quote_id).  Returns probe_id, quote_id, quote_ts and price; a probe
    without so early a quote has no row.
    """
    ticks = quotes.filter(F.col("price").isNotNull()).select(
        "ticker", F.date_trunc(unit, "ts").alias("bucket"),
        F.struct(F.col("ts").alias("quote_ts"), "quote_id", "price").alias("quote"))
    probes = probes.select("probe_id", "ticker", "probe_ts", F.date_trunc(unit, "probe_ts").alias("bucket"))
    # Stored, so that Spark knows the size and broadcasts the buckets below only where they are few.
    placed = stored_once(_placed(probes, ticks.select("ticker", "bucket").distinct()), "asof_probes")
    wanted = placed.select("ticker", "bucket").union(placed.select("ticker", "earlier")).distinct()
    near = stored_once(ticks.join(wanted, ["ticker", "bucket"], "left_semi"), "asof_quotes")

    rows = near.withColumn("at", F.col("quote.quote_ts")).unionByName(
        placed.withColumnRenamed("probe_ts", "at"), allowMissingColumns=True)
    # Quotes sort before probes at the same instant: a quote at that instant counts.
    until = (Window.partitionBy("ticker", "bucket").orderBy("at", F.col("probe_id").isNotNull(), "quote.quote_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("quote", F.last("quote", ignorenulls=True).over(until)).filter(F.col("probe_id").isNotNull())
    closes = near.groupBy("ticker", F.col("bucket").alias("earlier")).agg(F.max("quote").alias("close"))
    return (found.join(closes, ["ticker", "earlier"], "left")
            .select("probe_id", F.coalesce("quote", "close").alias("quote")).filter(F.col("quote").isNotNull())
            .select("probe_id", "quote.quote_id", "quote.quote_ts", "quote.price"))
