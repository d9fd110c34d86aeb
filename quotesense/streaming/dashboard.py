"""The whole live path: raw topics -> clean topics -> the dashboard's table of companies and days.

The dashboard reads the clean topics alone.  It keeps every record once, by its id, in parts of
neighbouring ids, and a small summary of each part per company and day.  A batch rewrites
only the parts that it has ids in, and their summaries; the dashboard is put together from
the summaries.  So a late message corrects its day, and neither order nor batches matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio, ratio
from quotesense.operators.index import index_series
from quotesense.sources.tables import Feeds
from quotesense.sources.topics import stream_clean_topic
from quotesense.sources.versions import VersionedTable
from quotesense.streaming.etl import NEWS_CLEAN_TOPIC, QUOTE_CLEAN_TOPIC, replay_feed
from quotesense.streaming.runtime import JobFolders, read_back, run_until_consumed
from quotesense.streaming.snapshots import write_batch_output

#: Ids rise with time, so a batch of recent messages falls into few parts of so many ids.
IDS_PER_PART = 1 << 20

ORDER = "order struct<kafka_ts:timestamp,kafka_partition:int,kafka_offset:bigint>"
FIELDS = ["ticker", "ts", "price", "score", "order"]
RECORDS = (f"kind string, id bigint, ticker string, ts timestamp, price decimal(18,4), score decimal(5,4), {ORDER}, "
           "part string")
DAYS = ("ticker string, day date, last struct<ts:timestamp,id:bigint,price:decimal(18,4)>, news_items bigint, scored bigint, "
        "score_sum decimal(20,4), part string")
DASHBOARD = ("ticker string, name string, day date, last_price double, move double, news_items bigint, "
             "mean_score double, points double")


def dashboard_records(quotes: DataFrame, news: DataFrame, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Clean quotes and clean news as rows of one kind."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("order")

    def part(kind: str, key: str):
        return F.concat(F.lit(f"{kind}-"), F.floor(F.col(key) / ids_per_part).cast("string")).alias("part")

    return quotes.select(F.lit("quote").alias("kind"), F.col("quote_id").alias("id"), "ticker", "ts", "price",
                         F.lit(None).cast("decimal(5,4)").alias("score"), order, part("quote", "quote_id")).unionByName(
        news.select(F.lit("news").alias("kind"), F.col("news_id").alias("id"), "ticker", "ts",
                    F.lit(None).cast("decimal(18,4)").alias("price"), "score", order, part("news", "news_id")))


def summarized(records: DataFrame) -> DataFrame:
    """Per part, company and day: the last quote, and number and scores of the news."""
    is_quote, is_news = F.col("kind") == "quote", F.col("kind") == "news"
    return records.groupBy("part", "ticker", F.to_date("ts").alias("day")).agg(
        F.max(F.when(is_quote, F.struct("ts", "id", "price"))).alias("last"),
        F.count_if(is_news).alias("news_items"), F.count("score").alias("scored"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("decimal(20,4)").alias("score_sum"))


def dashboard_table(days: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per member and day with a quote or news, from the parts' summaries."""
    rows = days.join(companies.select("ticker", "name"), "ticker").groupBy("ticker", "name", "day").agg(
        F.max("last").alias("last"), F.sum("news_items").alias("news_items"), F.sum("scored").alias("scored"),
        F.sum("score_sum").alias("score_sum"))
    rows = rows.withColumn("price", F.col("last.price"))
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closes = rows.filter("price IS NOT NULL").select("ticker", F.col("day").alias("bar_date"), F.col("price").alias("close"))
    points = index_series(closes, companies, "bar_date").select(F.col("bar_date").alias("day"), "points")
    return rows.withColumn("earlier", F.last("price", ignorenulls=True).over(before)).join(points, "day", "left").select(
        "ticker", "name", "day", F.col("price").cast("double").alias("last_price"),
        change_ratio(F.col("price"), F.col("earlier")).alias("move"), "news_items",
        ratio(F.col("score_sum"), F.col("scored")).alias("mean_score"), "points")


def keep_dashboard(records: DataFrame, companies: DataFrame, folders: JobFolders) -> None:
    """Keep the dashboard current from a stream of ``dashboard_records`` until it is consumed.

    A repeated batch starts from the state before it and replaces what it wrote.
    """
    spark = records.sparkSession
    kept = VersionedTable(spark, folders.sub("state/records"), RECORDS, "part")
    days = VersionedTable(spark, folders.sub("state/days"), DAYS, "part")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parts = [r.part for r in batch.select("part").distinct().collect()]
        if parts:
            # Of several messages with one id the first on the broker counts.
            first = kept.read(parts, batch_id).unionByName(batch).groupBy("part", "kind", "id").agg(
                F.min_by(F.struct(*FIELDS), "order").alias("r")).select("part", "kind", "id", "r.*")
            kept.replace(first, batch_id)
            days.replace(summarized(kept.read(parts, batch_id + 1)), batch_id)
            write_batch_output(dashboard_table(days.read(before=batch_id + 1), companies), folders.sub("dashboard"), batch_id)
        batch.unpersist()

    run_until_consumed(records.writeStream.foreachBatch(each), folders.sub("checkpoint/dashboard"))


def live_dashboard_end_to_end(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Validate both raw topics, publish clean records, and keep prices, news scores and index points per member and day."""
    folders = JobFolders(spark, "live_dashboard_end_to_end", folder)
    for kind in ("quotes", "news"):
        replay_feed(kind, spark, data_dir, folders, files_per_batch)
    topics = {"path": folders.output}
    records = dashboard_records(stream_clean_topic(spark, QUOTE_CLEAN_TOPIC, topics, "quotes", files_per_batch),
                                stream_clean_topic(spark, NEWS_CLEAN_TOPIC, topics, "news", files_per_batch))
    keep_dashboard(records, Feeds(spark, data_dir).companies, folders)
    tables = read_back(spark, folders.sub("dashboard"), f"{DASHBOARD}, batch long")
    newest = tables.agg(F.max("batch").alias("batch"))
    return tables.join(newest, "batch").drop("batch")


# Reference SQL (DuckDB) for the tests, over the first accepted record of each id: quotes and news.
LIVE_DASHBOARD_SQL = """
WITH q AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM quotes WHERE ticker IN (SELECT ticker FROM companies)),
n AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM news WHERE ticker IN (SELECT ticker FROM companies)),
closes AS (SELECT ticker, day, arg_max(price, (ts, quote_id)) AS price FROM q GROUP BY ALL),
moves AS (SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY day) - 1 AS move FROM closes),
tone AS (SELECT ticker, day, count(*) AS news_items, avg(score) AS mean_score FROM n GROUP BY ALL),
carried AS (SELECT d.day, c.ticker, c.shares, (SELECT arg_max(price, day) FROM closes k WHERE k.ticker = c.ticker AND k.day <= d.day) AS price
            FROM (SELECT DISTINCT day FROM closes) d CROSS JOIN companies c),
caps AS (SELECT day, sum(shares * price) AS cap FROM carried GROUP BY day HAVING count(price) = count(*)),
points AS (SELECT day, 1000 * cap / first(cap) OVER (ORDER BY day) AS points FROM caps)
SELECT ticker, name, day, price AS last_price, move, coalesce(news_items, 0) AS news_items, mean_score, points
FROM moves FULL JOIN tone USING (ticker, day) JOIN companies USING (ticker) LEFT JOIN points USING (day)
"""
