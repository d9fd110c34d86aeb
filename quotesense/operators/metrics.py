"""Broker monitoring analytics over scraped metric samples.

A series is (instance, metric, topic) with a NULL topic matching NULL.
Counters only grow until a broker restarts and they fall back towards zero;
the increase between two samples is the difference, or the new value itself
after a fall (a restart from zero).  Per-series ordering uses day buckets
stitched together (``quotesense.operators.sequence``), so a long-lived series
is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesense.functions.stats import approx_quantiles, nearest_rank
from quotesense.operators.sequence import neighbours, running_count

SERIES = ("instance", "metric", "topic")


def clean_samples(metrics: DataFrame, kind: str | None = None, metric: str | None = None) -> DataFrame:
    """One sample per series and ts (stored-twice scrapes collapse), NaN values dropped."""
    m = metrics
    if kind is not None:
        m = m.filter(F.col("kind") == kind)
    if metric is not None:
        m = m.filter(F.col("metric") == metric)
    m = m.filter(~F.isnan("value"))
    return m.groupBy(*SERIES, "ts").agg(F.min("value").alias("value"))


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Each sample after the first of its series with its delta and whether it was a reset."""
    n = neighbours(samples, value="value", unit="day", partition=SERIES, order=("ts",))
    prev = F.col("prev_value")
    reset = prev.isNotNull() & (F.col("value") < prev)
    delta = F.when(reset, F.col("value")).otherwise(F.col("value") - prev)
    return (n.filter(prev.isNotNull())
            .select(*SERIES, "ts", delta.alias("delta"), reset.alias("reset")))


def counter_rates(metrics: DataFrame, unit: str = "hour", seconds: int = 3600) -> DataFrame:
    d = counter_deltas(clean_samples(metrics, kind="counter"))
    return (d.groupBy(*SERIES, F.date_trunc(unit, "ts").alias("bucket_start"))
            .agg(F.sum("delta").alias("increase"), F.count_if("reset").alias("resets"))
            .select(*SERIES, "bucket_start", "increase", (F.col("increase") / seconds).alias("rate"), "resets"))


def gauge_summary(metrics: DataFrame) -> DataFrame:
    """Hourly samples, mean, max and nearest-rank p95 per gauge series.

    A series-hour holds one hour of scrapes, a bounded group, so the exact
    ``percentile_disc`` aggregate is cheap here.
    """
    g = clean_samples(metrics, kind="gauge")
    return (g.groupBy(*SERIES, F.date_trunc("hour", "ts").alias("bucket_start"))
            .agg(F.count("*").alias("samples"), F.avg("value").alias("mean"), F.max("value").alias("max"),
                 nearest_rank("value", 0.95).alias("p95")))


def gauge_quantiles_approx(metrics: DataFrame) -> DataFrame:
    g = clean_samples(metrics, kind="gauge")
    agg = g.groupBy(*SERIES, F.to_date("ts").alias("day")).agg(
        F.count("*").alias("samples"),
        approx_quantiles("value", [0.5, 0.95, 0.99]).alias("p"))
    return agg.select(*SERIES, "day", "samples", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def lag_episodes(metrics: DataFrame, threshold: float = 1000.0, min_samples: int = 3) -> DataFrame:
    """Maximal runs of consecutive consumer-lag samples above ``threshold``.

    Gaps-and-islands: every sample at or below the threshold is a break; the
    running number of breaks identifies the run a high sample belongs to.
    """
    s = clean_samples(metrics, metric="consumer_lag").select("instance", "topic", "ts", "value")
    s = s.withColumn("_break", F.col("value") <= threshold)
    s = running_count(s, "_break", "_run", unit="day", partition=("instance", "topic"), order=("ts",))
    high = s.filter(~F.col("_break"))
    ep = high.groupBy("instance", "topic", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count("*").alias("samples"), F.max("value").alias("peak"))
    return ep.filter(F.col("samples") >= min_samples).select("instance", "topic", "start_ts", "end_ts", "samples", "peak")


def scrape_gaps(metrics: DataFrame, gap_seconds: float | None = None, factor: float = 1.5) -> DataFrame:
    """Periods in which a broker returned no samples: consecutive distinct scrape
    times more than G seconds apart.

    With ``gap_seconds`` unset, G is ``factor`` times the broker's usual scrape interval:
    the median time between two samples of one series.
    """
    times = metrics.select("instance", "ts").distinct()
    n = neighbours(times, value="ts", unit="day", partition=("instance",), order=("ts",))
    gaps = (n.filter(F.col("prev_ts").isNotNull())
            .select("instance", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6).alias("seconds")))
    if gap_seconds is not None:
        return gaps.filter(F.col("seconds") > gap_seconds)
    series = neighbours(metrics.select(*SERIES, "ts").distinct(), value="ts", unit="day", partition=SERIES, order=("ts",))
    apart = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    typical = (series.filter(F.col("prev_ts").isNotNull()).groupBy("instance")
               .agg(F.percentile_approx(apart, 0.5, 10000).alias("_typical")))
    return (gaps.join(typical, "instance")
            .filter(F.col("seconds") > factor * F.col("_typical"))
            .select("instance", "gap_start", "gap_end", "seconds"))


def topic_throughput(metrics: DataFrame) -> DataFrame:
    d = counter_deltas(clean_samples(metrics, metric="messages_in_total"))
    return (d.groupBy("topic", F.to_date("ts").alias("day"))
            .agg(F.sum("delta").alias("messages"), F.count_distinct("instance").alias("instances")))
