"""Index jobs: forward-filled closes, points, weights, evolution and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio, ratio
from quotesense.operators import bars as B
from quotesense.operators import index as I
from quotesense.plans.prices import QUOTES_CTE
from quotesense.sources.tables import Feeds


def _daily_index(f: Feeds) -> DataFrame:
    return I.index_series(B.closes_from_ticks(f.quote_ticks, "day"), f.companies, "bar_date")


def _minute_index(f: Feeds) -> DataFrame:
    return I.index_series(B.closes_from_ticks(f.quote_ticks, "minute"), f.companies, "bucket_start")


def closes_forward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's close on every trading date, carried forward when it did not trade."""
    f = Feeds(spark, data_dir)
    return I.forward_filled_closes(B.closes_from_ticks(f.quote_ticks, "day"), f.companies)


def index_points_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily capitalisation-weighted index in points from a base of 1000."""
    return _daily_index(Feeds(spark, data_dir)).select("bar_date", "capitalisation", "points")


def index_points_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index minute by minute, member prices carried across minutes and days."""
    return _minute_index(Feeds(spark, data_dir)).select("bucket_start", "points")


def index_member_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's market capitalisation and index weight per trading date from the base date."""
    f = Feeds(spark, data_dir)
    daily = B.closes_from_ticks(f.quote_ticks, "day")
    filled = I.forward_filled_closes(daily, f.companies)
    dates = I.index_series(daily, f.companies).select("bar_date")
    caps = (filled.join(dates, "bar_date").join(f.companies.select("ticker", "shares"), "ticker")
            .select("ticker", "bar_date",
                    (F.col("shares").cast("double") * F.col("close").cast("double")).alias("market_cap")))
    total = F.sum("market_cap").over(Window.partitionBy("bar_date"))
    return caps.select("ticker", "bar_date", "market_cap", ratio(F.col("market_cap"), total).alias("weight"))


def index_daily_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close of the minute index, and the change on the day before."""
    minute = _minute_index(Feeds(spark, data_dir))
    order = F.col("bucket_start")
    days = (minute.groupBy(F.to_date("bucket_start").alias("index_date"))
            .agg(F.min_by("points", order).alias("open"), F.max("points").alias("high"),
                 F.min("points").alias("low"), F.max_by("points", order).alias("close")))
    prev = F.lag("close").over(Window.orderBy("index_date"))
    return days.select("index_date", "open", "high", "low", "close", prev.alias("prev_close"),
                       change_ratio(F.col("close"), prev).alias("change"))


def index_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's share of the daily change in index points."""
    f = Feeds(spark, data_dir)
    daily = B.closes_from_ticks(f.quote_ticks, "day")
    filled = I.forward_filled_closes(daily, f.companies)
    series = I.index_series(daily, f.companies)
    idx = I.index_returns(series)
    base = series.select("bar_date", "base_cap")
    w = Window.partitionBy("ticker").orderBy("bar_date")
    steps = filled.select("ticker", "bar_date", "close", F.lag("close").over(w).alias("prev"))
    j = (steps.join(idx.filter(F.col("prev_points").isNotNull()), "bar_date")
         .join(base, "bar_date")
         .join(f.companies.select("ticker", "shares"), "ticker"))
    pc = (F.lit(1000.0) * F.col("shares").cast("double")
          * ratio((F.col("close") - F.col("prev")), F.col("base_cap")))
    move = F.col("points") - F.col("prev_points")
    return j.select("ticker", "bar_date", pc.alias("points_change"),
                    ratio(pc, move).alias("share_of_move"))


def abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member daily return minus the index return of that date."""
    f = Feeds(spark, data_dir)
    return abnormal_of(f)


def abnormal_of(f: Feeds, daily: DataFrame | None = None, series: DataFrame | None = None) -> DataFrame:
    """Member return minus index return per date, from daily bars and the index
    series (computed here unless the caller already has them)."""
    daily = B.closes_from_ticks(f.quote_ticks, "day") if daily is None else daily
    series = I.index_series(daily, f.companies) if series is None else series
    moves = B.company_moves(daily).join(f.companies.select("ticker"), "ticker", "left_semi")
    idx = I.index_returns(series).filter(F.col("index_ret").isNotNull())
    return (moves.filter(F.col("ret").isNotNull()).join(idx, "bar_date")
            .select("ticker", "bar_date", "ret", "index_ret",
                    (F.col("ret") - F.col("index_ret")).alias("abnormal")))


# Reference SQL (DuckDB) for the tests; see ``quotesense.plans.prices.QUOTES_CTE``.


FILLED_CTE = """
mb AS (SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM companies)),
td AS (SELECT DISTINCT bar_date FROM mb),
fst AS (SELECT ticker, min(bar_date) AS f FROM mb GROUP BY ticker),
grid AS (SELECT fst.ticker, td.bar_date FROM fst JOIN td ON td.bar_date >= fst.f),
ff AS (
  SELECT g.ticker, g.bar_date, m.close AS own,
         last_value(m.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.bar_date
                                                ROWS UNBOUNDED PRECEDING) AS close
  FROM grid g LEFT JOIN mb m USING (ticker, bar_date)
),
cap AS (
  SELECT bar_date, sum(CAST(c.shares AS DECIMAL(38, 0)) * ff.close) AS cap, count(*) AS n
  FROM ff JOIN companies c USING (ticker) GROUP BY bar_date
),
d0 AS (SELECT min(bar_date) AS d0 FROM cap WHERE n = (SELECT count(*) FROM companies)),
idx AS (
  SELECT bar_date, CAST(cap AS DOUBLE) AS capitalisation,
         1000 * CAST(cap AS DOUBLE) / (SELECT CAST(cap AS DOUBLE) FROM cap
                                       WHERE bar_date = (SELECT d0 FROM d0)) AS points
  FROM cap WHERE bar_date >= (SELECT d0 FROM d0)
)"""

CLOSES_FORWARD_FILLED_SQL = f"""
WITH {QUOTES_CTE}, {FILLED_CTE}
SELECT ticker, bar_date, close, own IS NULL AS carried FROM ff
"""

INDEX_POINTS_DAILY_SQL = f"""
WITH {QUOTES_CTE}, {FILLED_CTE}
SELECT bar_date, capitalisation, points FROM idx
"""

INDEX_MEMBER_WEIGHTS_SQL = f"""
WITH {QUOTES_CTE}, {FILLED_CTE},
mc AS (
  SELECT ff.ticker, ff.bar_date, CAST(c.shares AS DOUBLE) * CAST(ff.close AS DOUBLE) AS market_cap
  FROM ff JOIN companies c USING (ticker) WHERE ff.bar_date IN (SELECT bar_date FROM idx)
)
SELECT ticker, bar_date, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY bar_date) AS weight
FROM mc
"""

ABNORMAL_RETURNS_SQL = f"""
WITH {QUOTES_CTE}, {FILLED_CTE},
ir AS (SELECT bar_date, points / lag(points) OVER (ORDER BY bar_date) - 1 AS index_ret FROM idx)
SELECT r.ticker, r.bar_date, r.ret, i.index_ret, r.ret - i.index_ret AS abnormal
FROM rets r JOIN ir i USING (bar_date)
WHERE r.ret IS NOT NULL AND i.index_ret IS NOT NULL AND r.ticker IN (SELECT ticker FROM companies)
"""

INDEX_CONTRIBUTION_SQL = f"""
WITH {QUOTES_CTE}, {FILLED_CTE},
base AS (SELECT cap AS base_cap FROM cap WHERE bar_date = (SELECT d0 FROM d0)),
steps AS (
  SELECT ticker, bar_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev FROM ff
),
ip AS (SELECT bar_date, points, lag(points) OVER (ORDER BY bar_date) AS prev_points FROM idx)
SELECT s.ticker, s.bar_date,
       1000.0 * CAST(c.shares AS DOUBLE) * CAST(s.close - s.prev AS DOUBLE) / CAST((SELECT base_cap FROM base) AS DOUBLE)
         AS points_change,
       CASE WHEN ip.points <> ip.prev_points THEN
         1000.0 * CAST(c.shares AS DOUBLE) * CAST(s.close - s.prev AS DOUBLE)
         / CAST((SELECT base_cap FROM base) AS DOUBLE) / (ip.points - ip.prev_points) END AS share_of_move
FROM steps s JOIN ip USING (bar_date) JOIN companies c USING (ticker)
WHERE ip.prev_points IS NOT NULL
"""

_MINUTE_FILLED_CTE = """
mq AS (
  SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price
  FROM quote_ticks WHERE price IS NOT NULL GROUP BY quote_id
),
mbars AS (
  SELECT ticker, date_trunc('minute', ts AT TIME ZONE 'UTC') AS bucket_start,
         arg_max(price, (ts, quote_id)) AS close
  FROM mq WHERE ticker IN (SELECT ticker FROM companies) GROUP BY ALL
),
mt AS (SELECT DISTINCT bucket_start FROM mbars),
mfirst AS (SELECT ticker, min(bucket_start) AS f FROM mbars GROUP BY ticker),
mgrid AS (SELECT mfirst.ticker, mt.bucket_start FROM mfirst JOIN mt ON mt.bucket_start >= mfirst.f),
mff AS (
  SELECT g.ticker, g.bucket_start,
         last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.bucket_start
                                                ROWS UNBOUNDED PRECEDING) AS close
  FROM mgrid g LEFT JOIN mbars b USING (ticker, bucket_start)
),
mcap AS (
  SELECT bucket_start, sum(CAST(c.shares AS DECIMAL(38, 0)) * mff.close) AS cap, count(*) AS n
  FROM mff JOIN companies c USING (ticker) GROUP BY bucket_start
),
m0 AS (SELECT min(bucket_start) AS m0 FROM mcap WHERE n = (SELECT count(*) FROM companies)),
midx AS (
  SELECT bucket_start, 1000 * CAST(cap AS DOUBLE) / (SELECT CAST(cap AS DOUBLE) FROM mcap
                                                    WHERE bucket_start = (SELECT m0 FROM m0)) AS points
  FROM mcap WHERE bucket_start >= (SELECT m0 FROM m0)
)"""

INDEX_POINTS_MINUTE_SQL = f"""
WITH {_MINUTE_FILLED_CTE}
SELECT bucket_start, points FROM midx
"""

INDEX_DAILY_EVOLUTION_SQL = f"""
WITH {_MINUTE_FILLED_CTE},
d AS (
  SELECT CAST(bucket_start AS DATE) AS index_date, arg_min(points, bucket_start) AS open, max(points) AS high,
         min(points) AS low, arg_max(points, bucket_start) AS close
  FROM midx GROUP BY 1
)
SELECT index_date, open, high, low, close, lag(close) OVER (ORDER BY index_date) AS prev_close,
       close / lag(close) OVER (ORDER BY index_date) - 1 AS change
FROM d
"""
