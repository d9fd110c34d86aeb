"""Live views of quotes, news and messages.

Event time is the trade or publication time.  A row counts only when it is
on time (received at most two minutes after its event time); the watermark
trails the largest event time by the same two minutes, so a window is
emitted once, final, when no on-time row can still reach it.  Copies of a
quote or a news edition are dropped within the watermark before counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio
from quotesense.operators import validation as V
from quotesense.streaming.runtime import LATENESS, ROW_LATENESS, JobFolders, read_back, run_until_consumed, stream_table
from quotesense.streaming.settling import LATENESS_MICROS, each_settled, on_time
from quotesense.streaming.snapshots import load_snapshot, save_snapshot, write_batch_output


def live_quotes(quotes: DataFrame) -> DataFrame:
    """On-time priced quotes, watermarked on ts, one row per quote_id.

    Spark takes a row at exactly the watermark for late, so it trails by a
    millisecond more than an on-time row can.
    """
    return (on_time(quotes).filter(F.col("price").isNotNull())
            .withWatermark("ts", ROW_LATENESS)
            .dropDuplicatesWithinWatermark(["quote_id"]))


def live_news(news: DataFrame) -> DataFrame:
    """On-time news editions, watermarked on ts, each (news_id, version) once."""
    return (on_time(news).withWatermark("ts", ROW_LATENESS)
            .dropDuplicatesWithinWatermark(["news_id", "version"]))


def each_finished_minute(quotes: DataFrame, folders: JobFolders, each: Callable[[DataFrame, int], None]) -> None:
    """Call ``each(bars, batch_id)`` with the one-minute bars that a micro-batch of a quote stream finishes.

    Copies of a quote share their ts, so they meet in one minute and count once.
    """
    def step(settled: DataFrame, batch_id: int) -> None:
        once = (settled.groupBy("quote_id", "ticker", F.date_trunc("minute", "ts").alias("minute"))
                .agg(F.min("ts").alias("ts"), F.min("price").alias("price")))
        bars = minute_bars(once).persist()
        each(bars, batch_id)
        bars.unpersist()

    each_settled(quotes, folders, step)


def news_by_quarter(news: DataFrame) -> DataFrame:
    """On-time news editions once each, with their quarter of an hour as ``window``."""
    return (on_time(news).withWatermark("ts", LATENESS)
            .groupBy("news_id", "version", "ticker", F.window("ts", "15 minutes"))
            .agg(F.min("score").alias("score")))


def _event_time(rows: DataFrame):
    """The time that later windows go by: that of an earlier window, if rows have one."""
    return F.window_time("window") if "window" in rows.columns else F.col("ts")


MINUTE_BAR = ("ticker string, bucket_start timestamp, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
              "close decimal(18,4), ticks bigint, batch long")


def minute_bars(quotes: DataFrame) -> DataFrame:
    """One-minute OHLC bars from live quotes; of a stream the finished ones (append mode)."""
    order = F.struct("ts", "quote_id")
    return (quotes.groupBy("ticker", F.window(_event_time(quotes), "1 minute"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count("*").alias("ticks"))
            .select("ticker", F.col("window.start").alias("bucket_start"),
                    "open", "high", "low", "close", "ticks"))


def _to_parquet(df: DataFrame, folders: JobFolders, mode: str = "append") -> DataFrame:
    writer = df.writeStream.format("parquet").option("path", folders.output).outputMode(mode)
    run_until_consumed(writer, folders.checkpoint)
    return read_back(df.sparkSession, folders.output, df.schema)


def stream_price_bars(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                      folder: str | None = None) -> DataFrame:
    """Finished one-minute bars per company from the live quote stream."""
    folders = JobFolders(spark, "stream_price_bars", folder)
    each_finished_minute(stream_table(spark, data_dir, "quote_ticks", files_per_batch), folders,
                         lambda bars, batch_id: write_batch_output(bars, folders.output, batch_id))
    return read_back(spark, folders.output, MINUTE_BAR).drop("batch")


def sentiment_windows(news: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    w = F.window(_event_time(news), length, slide)
    return (news.groupBy("ticker", w)
            .agg(F.count("*").alias("items"), F.count("score").alias("scored"),
                 F.avg(F.col("score").cast("double")).alias("mean_score"))
            .select("ticker", F.col("window.start").alias("window_start"), "items", "scored", "mean_score"))


def stream_sentiment_windows(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                             folder: str | None = None) -> DataFrame:
    """Rolling one-hour news sentiment per company, every fifteen minutes."""
    out = sentiment_windows(news_by_quarter(stream_table(spark, data_dir, "news_items", files_per_batch)))
    return _to_parquet(out, JobFolders(spark, "stream_sentiment_windows", folder))


def news_sessions(news: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Runs of one ticker's news in which neighbours are at most ``pause_minutes`` apart.

    News without a ticker forms sessions of its own.  A session is emitted once, when no
    on-time item can extend it.
    """
    # A session window ends before its gap is over, so a microsecond lets items exactly a pause apart meet.
    session = F.session_window("ts", f"{int(pause_minutes)} minutes 1 microsecond")
    return (news.groupBy("ticker", session)
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("items"),
                 F.avg(F.col("score").cast("double")).alias("mean_score"))
            .select("ticker", "session_start", "session_end", "items", "mean_score"))


def stream_news_sessions(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """How long and how strongly each company's stories keep going, from the live news stream."""
    news = live_news(stream_table(spark, data_dir, "news_items", files_per_batch))
    return _to_parquet(news_sessions(news), JobFolders(spark, "stream_news_sessions", folder))


def related_quotes(news: DataFrame, quotes: DataFrame, horizon_minutes: int = 5) -> DataFrame:
    """Each news item about a company with the quotes in the following minutes.

    No item is paired with single quotes, as busy minutes have many of both.  The minutes that lie
    whole within an item's horizon are counted once for all items.  In the minute it
    begins in and the one it ends in, quotes and items are put in order and counted along.
    """
    minutes = int(horizon_minutes)

    def minute(ts: str):
        return F.floor(F.unix_seconds(ts) / 60)

    ticks = quotes.select("ticker", minute("ts").alias("minute"), F.col("ts").alias("at"),
                          F.struct("ts", "quote_id", "price").alias("quote"))
    items = news.filter(F.col("ticker").isNotNull()).select(
        "ticker", F.struct("news_id", "version", "ts").alias("item"), "ts", minute("ts").alias("begin"))
    begins = items.select("ticker", "item", F.col("begin").alias("minute"), F.col("ts").alias("at"), F.lit(True).alias("begins"))
    ends = items.select("ticker", "item", (F.col("begin") + minutes).alias("minute"),
                        (F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("at"), F.lit(False).alias("begins"))
    within = (items.select("ticker", "item", "begin", F.explode(F.sequence("begin", F.col("begin") + minutes)).alias("minute"))
              .filter((F.col("minute") > F.col("begin")) & (F.col("minute") < F.col("begin") + minutes)).drop("begin"))

    # A quote at the very time of an item is before it, and one at the end of its horizon still counts.
    same_minute, is_item = Window.partitionBy("ticker", "minute"), F.col("item").isNotNull()
    up = same_minute.orderBy("at", is_item, "quote.quote_id").rowsBetween(Window.unboundedPreceding, 0)
    down = (same_minute.orderBy(F.desc("at"), is_item.desc(), F.desc("quote.quote_id"))
            .rowsBetween(Window.unboundedPreceding, 0))

    def passed(order, first: str, last: str):
        return F.struct(F.count("quote").over(order).alias("quotes"), F.first("quote", True).over(order).alias(first),
                        F.last("quote", True).over(order).alias(last))

    rows = ticks.unionByName(begins.unionByName(ends), allowMissingColumns=True)
    edges = (rows.withColumns({"until": passed(up, "first", "last"), "after": passed(down, "last", "first")})
             .filter(is_item)
             .select("ticker", "item", *[F.when(F.col("begins"), F.col(f"after.{c}")).otherwise(F.col(f"until.{c}")).alias(c)
                                         for c in ("quotes", "first", "last")]))
    whole = ticks.groupBy("ticker", "minute").agg(
        F.count("*").alias("quotes"), F.min("quote").alias("first"), F.max("quote").alias("last"))
    found = edges.unionByName(within.join(whole, ["ticker", "minute"]).drop("minute")).groupBy("ticker", "item").agg(
        F.sum("quotes").alias("quotes_after"), F.min("first").alias("first"), F.max("last").alias("last"))
    first, last = F.col("first.price"), F.col("last.price")
    return found.select("item.news_id", "item.version", "ticker", "quotes_after", first.alias("first_price"),
                        last.alias("last_price"), change_ratio(last, first).alias("move"))


RELATED_NEWS = ("news_id bigint, version int, ticker string, quotes_after bigint, first_price decimal(18,4), "
                "last_price decimal(18,4), move double, batch long")
HELD_EVENT = ("news_id bigint, version int, quote_id bigint, ticker string, ts timestamp, price decimal(18,4), "
              "sent boolean")


def follow_news(news: DataFrame, quotes: DataFrame, folders: JobFolders, horizon_minutes: int = 5) -> None:
    """Write the ``related_quotes`` of every on-time news edition once, when its horizon is over.

    Quotes are kept for the next micro-batch while an item may still need them, and items
    already written while copies of them may come.  Both go by the slower of the two streams.
    """
    spark = news.sparkSession
    state_dir, limit_dir = folders.sub("state/held"), folders.sub("state/settled")
    horizon = int(horizon_minutes) * 60_000_000
    at, is_news = F.unix_micros("ts"), F.col("news_id").isNotNull()

    def step(batch: DataFrame, batch_id: int) -> None:
        known = load_snapshot(spark, limit_dir, batch_id, "until long").first()
        fresh = batch if known is None else batch.filter(at >= known.until)
        rows = load_snapshot(spark, state_dir, batch_id, HELD_EVENT).unionByName(fresh)
        newest = rows.agg(F.max(F.when(is_news, at)).alias("news"), F.max(F.when(~is_news, at)).alias("quote")).first()
        until = known.until if known is not None else None
        if newest.news is not None and newest.quote is not None:
            until = min(newest.news, newest.quote) - LATENESS_MICROS
        over = F.lit(False) if newest.quote is None else at + horizon < newest.quote - LATENESS_MICROS
        items = (rows.filter(is_news).groupBy("news_id", "version")
                 .agg(F.min(F.struct("ts", "ticker")).alias("r"), F.max("sent").alias("sent"))
                 .select("news_id", "version", "r.ticker", "r.ts", "sent").withColumn("over", over).persist())
        ticks = (rows.filter(~is_news & F.col("ticker").isNotNull()).groupBy("quote_id", "ticker", "ts")
                 .agg(F.min("price").alias("price")))
        write_batch_output(related_quotes(items.filter("over AND NOT sent"), ticks, horizon_minutes), folders.output, batch_id)
        kept = F.lit(True) if until is None else at >= until
        held = items.filter(~F.col("over") | kept).withColumn("sent", F.col("sent") | F.col("over")).drop("over")
        needed = F.lit(True) if until is None else at > until - horizon
        save_snapshot(rows.filter(~is_news & needed).unionByName(held, allowMissingColumns=True), state_dir, batch_id)
        save_snapshot(spark.createDataFrame([] if until is None else [(until,)], "until long").coalesce(1),
                      limit_dir, batch_id)
        items.unpersist()

    def null(kind: str):
        return F.lit(None).cast(kind)

    events = on_time(news).select("news_id", "version", null("bigint").alias("quote_id"), "ticker", "ts",
                                  null("decimal(18,4)").alias("price"), F.lit(False).alias("sent")).unionByName(
        on_time(quotes).filter(F.col("price").isNotNull()).select(
            null("bigint").alias("news_id"), null("int").alias("version"), "quote_id", "ticker", "ts", "price",
            F.lit(False).alias("sent")))
    run_until_consumed(events.writeStream.foreachBatch(step), folders.checkpoint)


def stream_related_news(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                        folder: str | None = None) -> DataFrame:
    """Each live news item with the company's price reaction in the next five minutes."""
    folders = JobFolders(spark, "stream_related_news", folder)
    follow_news(stream_table(spark, data_dir, "news_items", files_per_batch),
                stream_table(spark, data_dir, "quote_ticks", files_per_batch), folders)
    return read_back(spark, folders.output, RELATED_NEWS).drop("batch")


def reject_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic, outcome and minute of broker time."""
    out = V.outcomes(messages).withWatermark("kafka_ts", LATENESS)
    return (out.groupBy("topic", "outcome", F.window("kafka_ts", "1 minute"))
            .agg(F.count("*").alias("messages"))
            .select("topic", "outcome", F.col("window.start").alias("window_start"), "messages"))


def stream_reject_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Validation outcomes per topic and minute from the raw message stream."""
    messages = stream_table(spark, data_dir, "feed_messages", files_per_batch)
    return _to_parquet(reject_counts(messages), JobFolders(spark, "stream_reject_counts", folder))


def distinct_tickers(news: DataFrame) -> DataFrame:
    """Per hour: distinct editions and an HLL estimate of distinct tickers."""
    return (news.groupBy(F.window(_event_time(news), "1 hour"))
            .agg(F.count("*").alias("items"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ticker", 14)).alias("approx_tickers"))
            .select(F.col("window.start").alias("window_start"), "items", "approx_tickers"))


def stream_distinct_tickers_approx(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                                   folder: str | None = None) -> DataFrame:
    """Live hourly breadth: how many different companies are in the news."""
    out = distinct_tickers(news_by_quarter(stream_table(spark, data_dir, "news_items", files_per_batch)))
    return _to_parquet(out, JobFolders(spark, "stream_distinct_tickers_approx", folder))


def latest_by_ticker(quotes: DataFrame) -> DataFrame:
    """Latest quote per ticker by (ts, quote_id); late rows count, state is one row per ticker."""
    last = F.max_by(F.struct("quote_id", "ts", "price"), F.struct("ts", "quote_id"))
    return (quotes.filter(F.col("price").isNotNull()).groupBy("ticker").agg(last.alias("q"))
            .select("ticker", "q.quote_id", "q.ts", "q.price"))


def stream_latest_quotes(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Continuously updated latest price per company.

    Complete mode rewrites the small per-ticker table after every micro-batch
    into a folder per batch; the newest complete batch is the current table.
    """
    folders = JobFolders(spark, "stream_latest_quotes", folder)
    latest = latest_by_ticker(stream_table(spark, data_dir, "quote_ticks", files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folders.output}/batch={batch_id}")

    run_until_consumed(latest.writeStream.outputMode("complete").foreachBatch(publish), folders.checkpoint)
    tables = read_back(spark, folders.output, "ticker string, quote_id bigint, ts timestamp, "
                                              "price decimal(18,4), batch long")
    newest = tables.agg(F.max("batch").alias("batch"))
    return tables.join(newest, "batch").select("ticker", "quote_id", "ts", "price")


# Reference SQL (DuckDB) for the tests: the final latest-quote table.
STREAM_LATEST_QUOTES_SQL = """
SELECT ticker, quote_id, ts, price FROM quote_ticks WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, quote_id DESC) = 1
"""
