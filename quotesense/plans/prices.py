"""Price jobs: bars, movements, latest prices, movers and intraday profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio
from quotesense.operators import bars as B
from quotesense.operators.cleaning import priced_quotes
from quotesense.sources.tables import Feeds


def price_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open/high/low/close and tick count per ticker (UTC dates)."""
    return B.bars_from_ticks(Feeds(spark, data_dir).quote_ticks, "day")


def price_bars_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute open/high/low/close and tick count per ticker."""
    return B.bars_from_ticks(Feeds(spark, data_dir).quote_ticks, "minute")


def company_moves_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change, return and direction against the previous existing bar."""
    return B.daily_moves(Feeds(spark, data_dir).quote_ticks)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last quote by (ts, quote_id) of every traded ticker, with the company name."""
    f = Feeds(spark, data_dir)
    return latest_quotes_of(f.quote_ticks.filter(F.col("price").isNotNull()), f.companies)


def latest_quotes_of(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Last priced quote of each ticker; copies of a quote do not matter."""
    last = (quotes.groupBy("ticker")
            .agg(F.max_by(F.struct("quote_id", "ts", "price"), F.struct("ts", "quote_id")).alias("q")))
    return (last.join(companies.select("ticker", "name"), "ticker", "left")
            .select("ticker", "name", "q.quote_id", "q.ts", "q.price"))


def top_movers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k largest gains and k largest losses per trading date."""
    moves = B.daily_moves(Feeds(spark, data_dir).quote_ticks)
    return movers_of(moves, k)


def movers_of(moves: DataFrame, k: int = 3) -> DataFrame:
    gains = moves.filter(F.col("ret") > 0)
    losses = moves.filter(F.col("ret") < 0)
    wg = Window.partitionBy("bar_date").orderBy(F.col("ret").desc(), "ticker")
    wl = Window.partitionBy("bar_date").orderBy(F.col("ret").asc(), "ticker")
    g = gains.select("bar_date", F.lit("gain").alias("side"), F.row_number().over(wg).alias("rank"), "ticker", "ret")
    l_ = losses.select("bar_date", F.lit("loss").alias("side"), F.row_number().over(wl).alias("rank"), "ticker", "ret")
    return (g.unionByName(l_).filter(F.col("rank") <= k)
            .select("bar_date", "side", F.col("rank").cast("int"), "ticker", "ret"))


def close_moving_average(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Mean close over each ticker's last n existing bars."""
    bars = B.closes_from_ticks(Feeds(spark, data_dir).quote_ticks, "day")
    w = Window.partitionBy("ticker").orderBy("bar_date").rowsBetween(-(n - 1), 0)
    return bars.select("ticker", "bar_date", "close",
                       F.avg(F.col("close").cast("double")).over(w).alias("ma"),
                       F.count("close").over(w).cast("int").alias("bars_used"))


def _half_hour_slot(c):
    """'HH:MM' label of the UTC half hour holding timestamp ``c``."""
    return F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds(c) / 1800) * 1800), "HH:mm")


def intraday_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, active days and mean absolute minute-bar move per half-hour slot."""
    quotes = priced_quotes(Feeds(spark, data_dir).quote_ticks)
    minute = B.price_bars(quotes, "minute")
    activity = (quotes.groupBy("ticker", _half_hour_slot(F.col("ts")).alias("slot"))
                .agg(F.count("*").alias("quotes"), F.count_distinct(F.to_date("ts")).alias("days")))
    moves = (minute.groupBy("ticker", _half_hour_slot(F.col("bucket_start")).alias("slot"))
             .agg(F.avg(F.abs(change_ratio(F.col("close"), F.col("open")))).alias("mean_abs_ret")))
    return activity.join(moves, ["ticker", "slot"], "left").select("ticker", "slot", "quotes", "days", "mean_abs_ret")


# Reference SQL (DuckDB) over the stored tables registered as views; used by
# the tests to check the DataFrame jobs.  UTC dates come from ``AT TIME ZONE``.
QUOTES_CTE = """
uq AS (
  SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price
  FROM quote_ticks WHERE price IS NOT NULL GROUP BY quote_id
),
bars AS (
  SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS bar_date,
         arg_min(price, (ts, quote_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, quote_id)) AS close, count(*) AS ticks
  FROM uq GROUP BY ALL
),
moves AS (
  SELECT ticker, bar_date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev_close
  FROM bars
),
rets AS (
  SELECT ticker, bar_date, close, prev_close, close - prev_close AS change,
         CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS ret
  FROM moves
)"""

PRICE_BARS_DAILY_SQL = f"""
WITH {QUOTES_CTE}
SELECT ticker, bar_date, open, high, low, close, ticks FROM bars
"""

COMPANY_MOVES_DAILY_SQL = f"""
WITH {QUOTES_CTE}
SELECT ticker, bar_date, close, prev_close, change, ret,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down'
            WHEN change = 0 THEN 'flat' END AS direction
FROM rets
"""

LATEST_QUOTES_SQL = f"""
WITH {QUOTES_CTE},
last AS (
  SELECT ticker, arg_max(quote_id, (ts, quote_id)) AS quote_id FROM uq GROUP BY ticker
)
SELECT l.ticker, c.name, u.quote_id, u.ts, u.price
FROM last l JOIN uq u USING (quote_id) LEFT JOIN companies c ON c.ticker = l.ticker
"""

TOP_MOVERS_SQL = f"""
WITH {QUOTES_CTE},
ranked AS (
  SELECT bar_date, 'gain' AS side, ticker, ret,
         row_number() OVER (PARTITION BY bar_date ORDER BY ret DESC, ticker) AS rank
  FROM rets WHERE ret > 0
  UNION ALL
  SELECT bar_date, 'loss', ticker, ret,
         row_number() OVER (PARTITION BY bar_date ORDER BY ret ASC, ticker)
  FROM rets WHERE ret < 0
)
SELECT bar_date, side, CAST(rank AS INTEGER) AS rank, ticker, ret FROM ranked WHERE rank <= 3
"""

CLOSE_MOVING_AVERAGE_SQL = f"""
WITH {QUOTES_CTE}
SELECT ticker, bar_date, close,
       avg(CAST(close AS DOUBLE)) OVER w AS ma,
       CAST(count(close) OVER w AS INTEGER) AS bars_used
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

PRICE_BARS_MINUTE_SQL = """
WITH uq AS (
  SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price
  FROM quote_ticks WHERE price IS NOT NULL GROUP BY quote_id
)
SELECT ticker, date_trunc('minute', ts AT TIME ZONE 'UTC') AS bucket_start,
       arg_min(price, (ts, quote_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, quote_id)) AS close, count(*) AS ticks
FROM uq GROUP BY ALL
"""

INTRADAY_ACTIVITY_PROFILE_SQL = """
WITH uq AS (
  SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price
  FROM quote_ticks WHERE price IS NOT NULL GROUP BY quote_id
),
q AS (SELECT ticker, ts AT TIME ZONE 'UTC' AS t, quote_id, price FROM uq),
slots AS (
  SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, t), '%H:%M') AS slot, count(*) AS quotes,
         count(DISTINCT CAST(t AS DATE)) AS days
  FROM q GROUP BY ALL
),
mb AS (
  SELECT ticker, date_trunc('minute', t) AS m, arg_min(price, (t, quote_id)) AS o, arg_max(price, (t, quote_id)) AS c
  FROM q GROUP BY ALL
),
mv AS (
  SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, m), '%H:%M') AS slot,
         avg(abs(CAST(c AS DOUBLE) / CAST(o AS DOUBLE) - 1)) AS mean_abs_ret
  FROM mb GROUP BY ALL
)
SELECT s.ticker, s.slot, s.quotes, s.days, m.mean_abs_ret FROM slots s LEFT JOIN mv m USING (ticker, slot)
"""
