"""Broker monitoring jobs over the scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotesense.operators import metrics as M
from quotesense.sources.tables import Feeds


def metric_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly increase, rate and resets of every counter series, restart-aware."""
    return M.counter_rates(Feeds(spark, data_dir).broker_metrics)


def metric_gauge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly samples, mean, max and nearest-rank p95 of every gauge series."""
    return M.gauge_summary(Feeds(spark, data_dir).broker_metrics)


def gauge_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50/p95/p99 of every gauge series, bounded memory."""
    return M.gauge_quantiles_approx(Feeds(spark, data_dir).broker_metrics)


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of consumer lag above 1000 for at least three scrapes in a row."""
    return M.lag_episodes(Feeds(spark, data_dir).broker_metrics, 1000.0, 3)


def metric_scrape_gaps(spark: SparkSession, data_dir: str, gap_seconds: float | None = None) -> DataFrame:
    """Periods without any sample from a broker (outages and failed scrapes)."""
    return M.scrape_gaps(Feeds(spark, data_dir).broker_metrics, gap_seconds)


def topic_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received per topic and day over all brokers, from restart-prone counters."""
    return M.topic_throughput(Feeds(spark, data_dir).broker_metrics)


# Reference SQL (DuckDB) for the tests.
_COUNTER_DELTAS_CTE = """
s AS (
  SELECT instance, metric, topic, ts, min(value) AS value FROM broker_metrics
  WHERE kind = 'counter' AND NOT isnan(value) AND CAST(value AS VARCHAR) NOT ILIKE '%nan%' GROUP BY ALL
),
d AS (
  SELECT *, lag(value) OVER (PARTITION BY instance, metric, topic ORDER BY ts) AS prev FROM s
),
deltas AS (
  SELECT instance, metric, topic, ts,
         CASE WHEN value < prev THEN value ELSE value - prev END AS delta, value < prev AS reset
  FROM d WHERE prev IS NOT NULL
)"""

METRIC_COUNTER_RATES_SQL = f"""
WITH {_COUNTER_DELTAS_CTE}
SELECT instance, metric, topic, date_trunc('hour', ts AT TIME ZONE 'UTC') AS bucket_start,
       sum(delta) AS increase, sum(delta) / 3600 AS rate, count(*) FILTER (WHERE reset) AS resets
FROM deltas GROUP BY ALL
"""

TOPIC_DAILY_THROUGHPUT_SQL = f"""
WITH {_COUNTER_DELTAS_CTE}
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(delta) AS messages,
       count(DISTINCT instance) AS instances
FROM deltas WHERE metric = 'messages_in_total' GROUP BY ALL
"""

METRIC_GAUGE_SUMMARY_SQL = """
WITH s AS (
  SELECT instance, metric, topic, ts, min(value) AS value FROM broker_metrics
  WHERE kind = 'gauge' AND NOT isnan(value) AND CAST(value AS VARCHAR) NOT ILIKE '%nan%' GROUP BY ALL
),
r AS (
  SELECT *, date_trunc('hour', ts AT TIME ZONE 'UTC') AS bucket_start,
         row_number() OVER (PARTITION BY instance, metric, topic, date_trunc('hour', ts AT TIME ZONE 'UTC')
                            ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY instance, metric, topic, date_trunc('hour', ts AT TIME ZONE 'UTC')) AS n
  FROM s
)
SELECT instance, metric, topic, bucket_start, count(*) AS samples, avg(value) AS mean, max(value) AS max,
       max(CASE WHEN pos = CAST(ceil(0.95 * n) AS BIGINT) THEN value END) AS p95
FROM r GROUP BY ALL
"""

CONSUMER_LAG_ALERTS_SQL = """
WITH s AS (
  SELECT instance, topic, ts, min(value) AS value FROM broker_metrics
  WHERE metric = 'consumer_lag' AND NOT isnan(value) AND CAST(value AS VARCHAR) NOT ILIKE '%nan%' GROUP BY ALL
),
k AS (
  SELECT *, sum(CASE WHEN value <= 1000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY instance, topic ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
  FROM s
)
SELECT instance, topic, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, max(value) AS peak
FROM k WHERE value > 1000 GROUP BY instance, topic, run HAVING count(*) >= 3
"""
