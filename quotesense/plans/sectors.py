"""Reports that need company profiles: sectors, and the index of freely traded shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio, ratio
from quotesense.operators import bars as B
from quotesense.operators import index as I
from quotesense.operators.cleaning import latest_news
from quotesense.sources.tables import Feeds, stored_once


def with_profile(member_days: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``profile``: the member's profile row that holds on ``bar_date``, NULL if none does yet."""
    known = profiles.select(F.col("ticker").alias("_ticker"), "valid_from", "sector", "free_float")
    holds = (F.col("ticker") == F.col("_ticker")) & (F.col("valid_from") <= F.col("bar_date"))
    return (member_days.join(known, holds, "left").groupBy(*member_days.columns)
            .agg(F.max_by(F.struct("sector", "free_float"), "valid_from").alias("profile")))


def filled_with_previous(closes: DataFrame, companies: DataFrame) -> DataFrame:
    """Members' closes on every trading date, each with that of the trading date before as ``before``."""
    w = Window.partitionBy("ticker").orderBy("bar_date")
    return I.forward_filled_closes(closes, companies).select(
        "ticker", "bar_date", "close", F.lag("close").over(w).alias("before"))


def free_float_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index of freely traded shares, chained so that a new free float alone never moves it."""
    f = Feeds(spark, data_dir)
    closes = stored_once(B.closes_from_ticks(f.quote_ticks), "daily_closes")
    dates = I.index_series(closes, f.companies).select("bar_date")
    held = with_profile(filled_with_previous(closes, f.companies), f.company_profiles)
    free = F.col("shares").cast("double") * F.coalesce("profile.free_float", F.lit(1)).cast("double")
    caps = (held.join(f.companies.select("ticker", "shares"), "ticker").join(dates, "bar_date").groupBy("bar_date")
            .agg(F.sum(free * F.col("close")).alias("float_cap"), F.sum(free * F.col("before")).alias("cap_before")))
    w = Window.orderBy("bar_date")  # one row per trading date
    growth = F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(ratio("float_cap", "cap_before"))
    return caps.withColumn("growth", growth).select(
        "bar_date", "float_cap", (F.lit(1000.0) * F.product("growth").over(w)).alias("points"))


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """News volume, tone and share return per sector and day."""
    f = Feeds(spark, data_dir)
    closes = stored_once(B.closes_from_ticks(f.quote_ticks), "daily_closes")
    filled = filled_with_previous(closes, f.companies)
    news = stored_once(
        latest_news(f.news_items, "ticker", "ts", "score").join(f.companies.select("ticker"), "ticker", "left_semi")
        .groupBy("ticker", F.to_date("ts").alias("bar_date"))
        .agg(F.count("*").alias("items"), F.count("score").alias("scored"), F.sum("score").alias("total")), "daily_news")
    days = (filled.select("bar_date", F.lit(True).alias("trading"))
            .unionByName(news.select("bar_date", F.lit(False).alias("trading")))
            .groupBy("bar_date").agg(F.max("trading").alias("trading")))
    calendar = days.agg(F.collect_list(F.struct("bar_date", "trading"))).scalar()  # one entry per day
    grid = f.companies.select("ticker", "shares", calendar.alias("days")) \
        .select("ticker", "shares", F.explode("days").alias("d")).select("ticker", "shares", "d.*")
    rows = with_profile(grid, f.company_profiles) \
        .join(filled, ["ticker", "bar_date"], "left").join(news, ["ticker", "bar_date"], "left")
    shares = F.when(F.col("close").isNotNull() & F.col("before").isNotNull(), F.col("shares").cast("double"))
    sums = rows.groupBy(F.col("profile.sector").alias("sector"), F.col("bar_date").alias("day")).agg(
        F.count("*").alias("members"), F.max("trading").alias("trading"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("news_items"), F.coalesce(F.sum("scored"), F.lit(0)).alias("scored"),
        F.sum("total").alias("total"), F.sum(shares * F.col("close")).alias("cap"),
        F.sum(shares * F.col("before")).alias("cap_before"))
    return sums.filter(F.col("trading") | (F.col("news_items") > 0)).select(
        "sector", "day", "members", "news_items", "scored", ratio("total", "scored").alias("mean_score"),
        change_ratio("cap", "cap_before").alias("sector_return"))


# Reference SQL (DuckDB) for the tests.  Closes of all members on all trading dates, and the latest editions.
MARKET_CTE = """
closes AS (SELECT ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, price AS close FROM quote_ticks
           WHERE price IS NOT NULL AND ticker IN (SELECT ticker FROM companies)
           QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY ts DESC, quote_id DESC) = 1),
days AS (SELECT DISTINCT day FROM closes),
grid AS (SELECT ticker, shares, day FROM companies CROSS JOIN days),
filled AS (SELECT g.ticker, g.shares, g.day, c.close,
                  lag(c.close) OVER (PARTITION BY g.ticker ORDER BY g.day) AS before
           FROM grid g ASOF JOIN closes c ON g.ticker = c.ticker AND g.day >= c.day),
news AS (SELECT news_id, ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, score, lower(trim(category)) AS category
         FROM news_items QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY version DESC) = 1)
"""

FREE_FLOAT_INDEX_SQL = f"""
WITH {MARKET_CTE},
caps AS (SELECT f.day, count(*) AS n, sum(shares * coalesce(free_float, 1)::DOUBLE * close) AS cap,
                sum(shares * coalesce(free_float, 1)::DOUBLE * before) AS cap_before
         FROM filled f ASOF LEFT JOIN company_profiles p ON f.ticker = p.ticker AND f.day >= p.valid_from GROUP BY f.day),
based AS (SELECT *, row_number() OVER (ORDER BY day) AS i FROM caps WHERE n = (SELECT count(*) FROM companies))
SELECT day AS bar_date, cap AS float_cap,
       1000 * product(CASE WHEN i = 1 THEN 1 ELSE cap / cap_before END) OVER (ORDER BY day) AS points
FROM based
"""

SECTOR_SENTIMENT_ROLLUP_SQL = f"""
WITH {MARKET_CTE},
every AS (SELECT day FROM days UNION SELECT day FROM news WHERE ticker IN (SELECT ticker FROM companies)),
members AS (SELECT m.ticker, m.day, p.sector FROM (SELECT ticker, day FROM companies CROSS JOIN every) m
            ASOF LEFT JOIN company_profiles p ON m.ticker = p.ticker AND m.day >= p.valid_from),
told AS (SELECT ticker, day, count(*) AS items, count(score) AS scored, sum(score) AS total FROM news GROUP BY ALL)
SELECT sector, m.day, count(*) AS members, coalesce(sum(items), 0) AS news_items, coalesce(sum(scored), 0) AS scored,
       sum(total)::DOUBLE / nullif(sum(scored), 0) AS mean_score,
       sum(shares * close::DOUBLE) FILTER (before IS NOT NULL)
       / sum(shares * before::DOUBLE) FILTER (before IS NOT NULL) - 1 AS sector_return
FROM members m LEFT JOIN told t ON m.ticker = t.ticker AND m.day = t.day
LEFT JOIN filled f ON m.ticker = f.ticker AND m.day = f.day
GROUP BY sector, m.day HAVING sum(items) > 0 OR m.day IN (SELECT day FROM days)
"""
