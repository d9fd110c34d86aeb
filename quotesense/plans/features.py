"""Features for purchase models: what was known about each member at the end of each trading date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio, ratio
from quotesense.operators.bars import closes_from_ticks, company_moves
from quotesense.sources.tables import Feeds, stored_once


def known_prices(ticks: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (ticker, as_of): the last quote received by the end of that date, and the last one of an earlier date.

    Ticks are first reduced, within each task, to the last quote per ticker, trade date and date by which
    it was known.  Everything after that works on days, whatever the number of ticks.
    """
    known = F.greatest(F.to_date("ts"), F.to_date("received_at")).alias("known")
    days = ticks.filter(F.col("price").isNotNull()).groupBy("ticker", F.to_date("ts").alias("day"), known).agg(
        F.max(F.struct("ts", "quote_id", "price")).alias("quote"))
    days = stored_once(days, "known_prices")
    until = (F.col("g.ticker") == F.col("d.ticker")) & (F.col("d.known") <= F.col("g.as_of"))
    last = grid.alias("g").join(days.alias("d"), until, "left").groupBy("g.ticker", "g.as_of").agg(
        F.max("d.quote").alias("last"))
    earlier = until & (F.col("d.day") < F.to_date("g.last.ts"))
    return last.alias("g").join(days.alias("d"), earlier, "left").groupBy("g.ticker", "g.as_of", "g.last").agg(
        F.max("d.quote").alias("earlier"))


def known_news(news: DataFrame, days: int = 7) -> DataFrame:
    """Per (ticker, as_of): number and mean score of the items of the last ``days`` dates, as known then.

    An edition counts from the date by which it was received until a later one replaces it.
    """
    editions = news.groupBy("news_id", "version").agg(
        F.min(F.struct("received_at", "ts", "ticker", "score")).alias("r")).select("news_id", "version", "r.*")
    editions = editions.withColumn("known", F.greatest(F.to_date("ts"), F.to_date("received_at")))
    later = Window.partitionBy("news_id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    ends = F.least(F.date_add(F.to_date("ts"), days - 1), F.date_sub(F.min("known").over(later), 1))
    valid = editions.withColumn("end", ends).filter("known <= end AND ticker IS NOT NULL")
    return valid.select("ticker", "score", F.explode(F.sequence("known", "end")).alias("as_of")).groupBy("ticker", "as_of").agg(
        F.count("*").alias("news"), ratio(F.sum("score"), F.count("score")).alias("mean_score"))


def purchase_features(ticks: DataFrame, news: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per member and trading date: features known by its end, and the return of the member's next bar."""
    members = companies.select("ticker")
    moves = stored_once(company_moves(closes_from_ticks(ticks)).join(members, "ticker", "left_semi")
                        .select("ticker", F.col("bar_date").alias("as_of"), "ret"), "member_moves")
    trading = moves.select("as_of").distinct()
    span = moves.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last")).first()
    every = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    grid = members.select("ticker", F.explode(every).alias("as_of")).join(trading, "as_of").select("ticker", "as_of")
    after = Window.partitionBy("ticker").orderBy("as_of").rowsBetween(1, Window.unboundedFollowing)
    bars = grid.join(moves.select("ticker", "as_of", F.struct("ret").alias("bar")), ["ticker", "as_of"], "left")
    labels = bars.select("ticker", "as_of", F.first("bar", ignorenulls=True).over(after)["ret"].alias("next_return"))
    return labels.join(known_prices(ticks, grid), ["ticker", "as_of"]) \
        .join(known_news(news), ["ticker", "as_of"], "left").select(
        "ticker", "as_of", F.col("last.price").alias("last_price"),
        change_ratio(F.col("last.price"), F.col("earlier.price")).alias("day_return"),
        F.coalesce("news", F.lit(0)).cast("long").alias("news_7d"), F.col("mean_score").alias("mean_score_7d"), "next_return")


def purchase_features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each member at the end of each trading date, and the return that followed."""
    f = Feeds(spark, data_dir)
    return purchase_features(f.quote_ticks, f.news_items, f.companies)


# Reference SQL (DuckDB) for the tests.
PURCHASE_FEATURES_DAILY_SQL = """
WITH q AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
                  greatest(CAST(ts AT TIME ZONE 'UTC' AS DATE), CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS known
           FROM quote_ticks WHERE price IS NOT NULL AND ticker IN (SELECT ticker FROM companies)),
bars AS (SELECT ticker, day, arg_max(price, (ts, quote_id)) AS price FROM q GROUP BY ALL),
moves AS (SELECT ticker, day, CAST(price AS DOUBLE) / CAST(lag(price) OVER (PARTITION BY ticker ORDER BY day) AS DOUBLE) - 1 AS ret FROM bars),
grid AS (SELECT ticker, day AS as_of FROM companies CROSS JOIN (SELECT DISTINCT day FROM bars)),
seen AS (SELECT g.ticker, as_of, day, arg_max(price, (ts, quote_id)) AS price FROM grid g JOIN q ON q.ticker = g.ticker AND known <= as_of GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, as_of ORDER BY day DESC) AS place FROM seen),
n AS (SELECT as_of, news_items.* FROM (SELECT DISTINCT as_of FROM grid)
      JOIN news_items ON greatest(CAST(ts AT TIME ZONE 'UTC' AS DATE), CAST(received_at AT TIME ZONE 'UTC' AS DATE)) <= as_of
      QUALIFY row_number() OVER (PARTITION BY as_of, news_id ORDER BY version DESC) = 1),
tone AS (SELECT ticker, as_of, count(*) AS items, avg(CAST(score AS DOUBLE)) AS mean_score FROM n
         WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) > as_of - 7 GROUP BY ALL)
SELECT g.ticker, g.as_of, a.price AS last_price, CAST(a.price AS DOUBLE) / CAST(b.price AS DOUBLE) - 1 AS day_return,
       coalesce(items, 0) AS news_7d, mean_score AS mean_score_7d,
       (SELECT arg_min(struct_pack(r := ret), day) FROM moves m WHERE m.ticker = g.ticker AND m.day > g.as_of).r AS next_return
FROM grid g LEFT JOIN ranked a ON a.ticker = g.ticker AND a.as_of = g.as_of AND a.place = 1
LEFT JOIN ranked b ON b.ticker = g.ticker AND b.as_of = g.as_of AND b.place = 2
LEFT JOIN tone t ON t.ticker = g.ticker AND t.as_of = g.as_of
"""
