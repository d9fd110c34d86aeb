"""Live index, price-spike alerts and news alerts: state carried between micro-batches.

These run in ``foreachBatch`` after the streaming bar aggregation, with the
small state they need (each member's last close, the index base, each
ticker's last bar) kept in per-batch snapshots (``streaming.snapshots``).
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio
from quotesense.functions.sentiment import sentiment_label
from quotesense.operators.index import index_series
from quotesense.sources.tables import Feeds
from quotesense.streaming.live import each_finished_minute
from quotesense.streaming.runtime import JobFolders, read_back, run_until_consumed, stream_table
from quotesense.streaming.snapshots import load_snapshot, save_snapshot, write_batch_output

CLOSE_STATE = "ticker string, bucket_start timestamp, close decimal(18,4)"
BASE_STATE = "base_cap decimal(38,4)"
_EPOCH = "1970-01-01 00:00:00"


def index_step(companies: DataFrame, folders: JobFolders) -> Callable[[DataFrame, int], None]:
    """What writes a batch's index points from its finished bars, members' last closes carried across batches.

    A batch's member bars are preceded by the carried closes (placed at the
    epoch so they sort first); the index series is rebuilt for the batch's
    minutes.  The base capitalisation is a single value: once the first
    complete minute has fixed it, it is read back from the snapshot.
    """
    spark = companies.sparkSession
    closes_dir, base_dir = folders.sub("state/closes"), folders.sub("state/base")
    epoch = F.lit(_EPOCH).cast("timestamp")

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = load_snapshot(spark, closes_dir, batch_id, CLOSE_STATE)
        known = load_snapshot(spark, base_dir, batch_id, BASE_STATE).first()
        base = known.base_cap if known is not None else None
        member_bars = (batch.join(companies.select("ticker"), "ticker", "left_semi")
                       .select("ticker", "bucket_start", "close"))
        carried = prev.select("ticker", epoch.alias("bucket_start"), "close")
        combined = carried.unionByName(member_bars)
        series = (index_series(combined, companies, "bucket_start")
                  .filter(F.col("bucket_start") > epoch).persist())
        if base is None:
            first = series.orderBy("bucket_start").select("base_cap").first()
            base = first.base_cap if first is not None else None
        if base is not None:
            points = F.lit(1000.0) * F.col("capitalisation") / F.lit(float(base))
            write_batch_output(series.select("bucket_start", points.alias("points")), folders.output, batch_id)
        else:
            write_batch_output(series.select("bucket_start", F.lit(None).cast("double").alias("points"))
                               .filter(F.lit(False)), folders.output, batch_id)
        merged = combined.groupBy("ticker").agg(F.max_by("close", "bucket_start").alias("close"),
                                                F.max("bucket_start").alias("bucket_start"))
        save_snapshot(merged.select("ticker", "bucket_start", "close"), closes_dir, batch_id)
        save_snapshot(spark.createDataFrame([] if base is None else [(Decimal(base),)], BASE_STATE),
                      base_dir, batch_id)
        series.unpersist()

    return each


def live_index(bars: DataFrame, companies: DataFrame, folders: JobFolders) -> None:
    """Index points per finished minute from a stream of bars."""
    run_until_consumed(bars.writeStream.foreachBatch(index_step(companies, folders)), folders.checkpoint)


def stream_index_points(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                        folder: str | None = None) -> DataFrame:
    """The index level minute by minute from the live quote stream."""
    folders = JobFolders(spark, "stream_index_points", folder)
    each_finished_minute(stream_table(spark, data_dir, "quote_ticks", files_per_batch), folders,
                         index_step(Feeds(spark, data_dir).companies, folders))
    return read_back(spark, folders.output, "bucket_start timestamp, points double, batch long").select(
        "bucket_start", "points")


def live_contributions(quotes: DataFrame, companies: DataFrame, folders: JobFolders) -> None:
    """What each member added to the index in every finished minute after the base minute.

    Members that did not trade keep their last price, which is carried across batches.
    A minute follows the base minute if every member had a price before it.
    """
    spark = quotes.sparkSession
    closes_dir, base_dir = folders.sub("state/closes"), folders.sub("state/base")
    members = companies.select("ticker", F.col("shares").cast("decimal(20,0)").alias("shares"))
    tickers = [r.ticker for r in members.select("ticker").collect()]  # the index's fixed member list

    def each(batch: DataFrame, batch_id: int) -> None:
        carried = load_snapshot(spark, closes_dir, batch_id, CLOSE_STATE)
        known = load_snapshot(spark, base_dir, batch_id, BASE_STATE).first()
        traded = batch.filter(F.col("ticker").isin(tickers)).select("ticker", "bucket_start", "close").persist()
        until = Window.partitionBy("ticker").orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
        before = Window.partitionBy("ticker").orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, -1)
        minute = Window.partitionBy("bucket_start")
        grid = (traded.select("bucket_start").distinct()
                .withColumn("ticker", F.explode(F.array(*map(F.lit, tickers))))
                .join(traded, ["ticker", "bucket_start"], "left")
                .join(carried.select("ticker", F.col("close").alias("held")), "ticker", "left")
                .join(members, "ticker")
                .withColumns({"price": F.coalesce(F.last("close", True).over(until), "held"),
                              "previous": F.coalesce(F.last("close", True).over(before), "held")})
                .persist())
        base = known.base_cap if known is not None else None
        if base is None:
            first = (grid.groupBy("bucket_start")
                     .agg(F.sum(F.col("shares") * F.col("price")).alias("cap"), F.count("price").alias("priced"))
                     .filter(F.col("priced") == len(tickers)).orderBy("bucket_start").first())
            base = first.cap if first is not None else None
        moved = F.col("shares") * (F.col("price") - F.col("previous"))
        total = F.sum("moved").over(minute).cast("double")
        rows = (grid.withColumns({"moved": moved, "ready": F.count("previous").over(minute)})
                .withColumn("total", total).filter(F.col("ready") == len(tickers)))
        points = F.lit(1000.0) * F.col("moved").cast("double") / F.lit(float(base) if base is not None else None).cast("double")
        share = F.when(F.col("total") != 0, F.col("moved").cast("double") / F.col("total"))
        write_batch_output(rows.select("ticker", "bucket_start", "price", points.alias("points_change"),
                                       share.alias("share_of_move")), folders.output, batch_id)
        last = carried.unionByName(traded).groupBy("ticker").agg(
            F.max("bucket_start").alias("bucket_start"), F.max_by("close", "bucket_start").alias("close"))
        save_snapshot(last, closes_dir, batch_id)
        save_snapshot(spark.createDataFrame([] if base is None else [(Decimal(base),)], BASE_STATE), base_dir, batch_id)
        grid.unpersist()
        traded.unpersist()

    if tickers:
        each_finished_minute(quotes, folders, each)


def stream_index_contribution(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Each minute's move of the live index by the member companies that caused it."""
    folders = JobFolders(spark, "stream_index_contribution", folder)
    live_contributions(stream_table(spark, data_dir, "quote_ticks", files_per_batch), Feeds(spark, data_dir).companies, folders)
    return read_back(spark, folders.output, "ticker string, bucket_start timestamp, price decimal(18,4), "
                                            "points_change double, share_of_move double, batch long").drop("batch")


def spike_alerts(quotes: DataFrame, folders: JobFolders, threshold: float = 0.05) -> None:
    """Alert when a minute close moves more than ``threshold`` against the ticker's
    previous minute bar of the same UTC date; each ticker's last bar is carried."""
    spark = quotes.sparkSession
    state_dir = folders.sub("state/last_bar")

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = load_snapshot(spark, state_dir, batch_id, CLOSE_STATE).withColumn("_new", F.lit(False))
        rows = batch.select("ticker", "bucket_start", "close").withColumn("_new", F.lit(True)).unionByName(prev)
        w = Window.partitionBy("ticker").orderBy("bucket_start")
        prior = F.lag(F.struct("bucket_start", "close")).over(w)
        j = rows.select("*", prior.alias("_p"))
        same_day = F.to_date(F.col("_p.bucket_start")) == F.to_date("bucket_start")
        prev_close = F.when(same_day, F.col("_p.close"))
        ret = change_ratio(F.col("close"), prev_close)
        alerts = (j.filter(F.col("_new")).select("ticker", "bucket_start", prev_close.alias("prev_close"), "close",
                                                 ret.alias("ret"))
                  .filter(F.abs(F.col("ret")) > threshold))
        write_batch_output(alerts, folders.output, batch_id)
        last = rows.groupBy("ticker").agg(F.max_by(F.struct("bucket_start", "close"), "bucket_start").alias("b"))
        save_snapshot(last.select("ticker", "b.bucket_start", "b.close"), state_dir, batch_id)

    each_finished_minute(quotes, folders, each)


def stream_price_spike_alerts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Minute closes more than five percent away from the previous minute bar."""
    folders = JobFolders(spark, "stream_price_spike_alerts", folder)
    spike_alerts(stream_table(spark, data_dir, "quote_ticks", files_per_batch), folders, 0.05)
    schema = ("ticker string, bucket_start timestamp, prev_close decimal(18,4), close decimal(18,4), "
              "ret double, batch long")
    return read_back(spark, folders.output, schema).select("ticker", "bucket_start", "prev_close", "close", "ret")


ALERT_COLUMNS = ["news_id", "version", "ticker", "ts", "score", "label", "received_at"]
ALERT_SCHEMA = ("news_id bigint, version int, ticker string, ts timestamp, score decimal(5,4), label string, "
                "received_at timestamp, batch long, news_date date")


def news_alerts(news: DataFrame, companies: DataFrame, folders: JobFolders, threshold: float = 0.8) -> None:
    """One alert per qualifying (news_id, version) about a member, late rows included.

    Alerts already sent are looked up in the alert table itself, restricted
    to the publication dates of the batch (partition pruning), so an exact
    copy arriving any time later never alerts twice and a replayed batch
    finds its own earlier alerts and sends nothing new.
    """
    spark = news.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        strong = (batch.join(companies.select("ticker"), "ticker", "left_semi")
                  .filter(F.col("score").isNotNull() & (F.abs(F.col("score")) >= threshold)))
        first = (strong.groupBy("news_id", "version")
                 .agg(F.min_by(F.struct("ticker", "ts", "score"), "received_at").alias("r"),
                      F.min("received_at").alias("received_at"))
                 .select("news_id", "version", "r.ticker", "r.ts", "r.score",
                         sentiment_label("r.score").alias("label"), "received_at")
                 .withColumn("news_date", F.to_date("ts"))).persist()
        cached = first
        dates = [r[0] for r in first.select("news_date").distinct().collect()]
        if batch_id > 0 and dates:
            sent = (read_back(spark, folders.output, ALERT_SCHEMA)
                    .filter((F.col("batch") < batch_id) & F.col("news_date").isin(dates))
                    .select("news_id", "version"))
            first = first.join(sent, ["news_id", "version"], "left_anti")
        write_batch_output(first, folders.output, batch_id, partition_by="news_date")
        cached.unpersist()

    run_until_consumed(news.writeStream.foreachBatch(each), folders.checkpoint)


def stream_news_alerts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                       folder: str | None = None) -> DataFrame:
    """Alerts for strongly positive or negative news about index members."""
    folders = JobFolders(spark, "stream_news_alerts", folder)
    news_alerts(stream_table(spark, data_dir, "news_items", files_per_batch), Feeds(spark, data_dir).companies, folders, 0.8)
    return read_back(spark, folders.output, ALERT_SCHEMA).select(*ALERT_COLUMNS)


# Reference SQL (DuckDB) for the tests: every alert the stream sends.
STREAM_NEWS_ALERTS_SQL = """
SELECT news_id, version, min(ticker) AS ticker, min(ts) AS ts, min(score) AS score,
       CASE WHEN min(score) > 0 THEN 'positive' ELSE 'negative' END AS label,
       min(received_at) AS received_at
FROM news_items
WHERE ticker IN (SELECT ticker FROM companies) AND score IS NOT NULL AND abs(score) >= 0.8
GROUP BY news_id, version
"""
