"""Raw topic -> validated, typed records on the clean topic, rejects to a quarantine.

Both feeds run the same stateless plan: decode, validate (first failing rule
wins), publish accepted records keyed by ticker with a fixed Avro schema, and
write rejected messages with their payload and reason.  Nothing is shuffled.
Each micro-batch is cached once and written to both sinks; both writes are
keyed by the batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it, and the checkpoint resumes at the next batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense import schemas
from quotesense.functions.sentiment import lexicon_score, sentiment_label
from quotesense.operators import validation as V
from quotesense.operators.news import lexicon_weights
from quotesense.operators.validation import repackage_avro
from quotesense.sources.topics import publish_batch, read_file_topic, read_topic
from quotesense.sources.tables import Feeds
from quotesense.streaming.runtime import JobFolders, read_back, run_until_consumed

QUOTE_CLEAN_TOPIC = "mkt.quotes.clean"
NEWS_CLEAN_TOPIC = "mkt.news.clean"
BATCH_METRICS = "topic string, messages long, rejected long, seconds double"


def feed_etl(messages: DataFrame, kind: str, clean_cols, avro_schema: str, clean_topic: str,
             transport: dict, quarantine: str, checkpoint: str, metrics: str | None = None) -> None:
    """Run one feed's ETL (``kind`` quotes or news) over a stream of raw messages until it is consumed.

    With ``metrics``, every batch leaves a record there: per topic its messages by
    outcome, and the seconds that the batch took.  The record is written before the batch counts as done, under its
    number: none is lost, and a repeated batch replaces its own.
    """
    validated = V.decode_messages(messages, kind)
    position = ["kafka_partition", "kafka_offset", "kafka_ts"]

    def each(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        batch = batch.persist()
        accepted = repackage_avro(batch.filter(F.col("reason").isNull()), kind)
        publish_batch(accepted, clean_topic, transport, "key", clean_cols + position, avro_schema, batch_id)
        (batch.filter(F.col("reason").isNotNull())
         .select(*V.QUARANTINE_COLUMNS, "payload")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        if metrics:
            counts = batch.groupBy("topic").agg(F.count("*").alias("messages"), F.count("reason").alias("rejected")).collect()
            seconds = time.monotonic() - started
            spark = batch.sparkSession
            spark.createDataFrame([(*r, seconds) for r in counts], BATCH_METRICS).coalesce(1) \
                .write.mode("overwrite").parquet(f"{metrics}/batch={batch_id}")
        batch.unpersist()

    run_until_consumed(validated.writeStream.foreachBatch(each), checkpoint)


FEEDS = {
    "quotes": (V.QUOTE_TOPIC, V.QUOTE_CLEAN_COLUMNS, schemas.CLEAN_QUOTE_AVRO, QUOTE_CLEAN_TOPIC),
    "news": (V.NEWS_TOPIC, V.NEWS_CLEAN_COLUMNS, schemas.CLEAN_NEWS_AVRO, NEWS_CLEAN_TOPIC),
}


def replay_feed(kind: str, spark: SparkSession, data_dir: str, folders: JobFolders,
                files_per_batch: int | None = None, metrics: str | None = None) -> None:
    """Run the stored raw messages of one feed through its ETL; clean records go to ``folders.output``."""
    raw_topic, clean_cols, avro_schema, clean_topic = FEEDS[kind]
    source = {"path": data_dir, "glob": "feed_messages*.parquet"}
    feed_etl(read_topic(spark, raw_topic, source, files_per_batch), kind, clean_cols, avro_schema, clean_topic,
             {"path": folders.output}, folders.sub(f"quarantine/{kind}"), f"{folders.checkpoint}/{kind}", metrics)


def quote_stream_etl(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw quote topic -> clean quote topic; returns the published records."""
    folders = JobFolders(spark, "quote_stream_etl", folder)
    replay_feed("quotes", spark, data_dir, folders)
    return read_file_topic(spark, QUOTE_CLEAN_TOPIC, {"path": folders.output}).select(
        "quote_id", "ticker", "ts", "price", "kafka_partition", "kafka_offset")


def news_stream_etl(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw news topic -> clean news topic; returns the published records."""
    folders = JobFolders(spark, "news_stream_etl", folder)
    replay_feed("news", spark, data_dir, folders)
    return read_file_topic(spark, NEWS_CLEAN_TOPIC, {"path": folders.output}).select(
        "news_id", "ticker", "ts", "category", "text", "score", "kafka_partition", "kafka_offset")


def stream_run_metrics(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                       folder: str | None = None) -> DataFrame:
    """Messages, errors, processing time and throughput of the validation streams, per topic."""
    folders = JobFolders(spark, "stream_run_metrics", folder)
    batches = None
    for kind in FEEDS:
        metrics = folders.sub(f"metrics/{kind}")
        replay_feed(kind, spark, data_dir, folders, files_per_batch, metrics)
        found = read_back(spark, metrics, BATCH_METRICS)
        batches = found if batches is None else batches.unionByName(found)
    total = batches.groupBy("topic").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"), F.count("*").alias("batches"),
        F.sum("seconds").alias("busy_seconds"), F.max("seconds").alias("slowest_batch_seconds"))
    return total.select("topic", "messages", (F.col("messages") - F.col("rejected")).alias("accepted"), "rejected", "batches",
                        "busy_seconds", "slowest_batch_seconds",
                        F.try_divide("messages", "busy_seconds").alias("messages_per_second"))


def stream_news_scoring(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                        folder: str | None = None) -> DataFrame:
    """Every accepted live news message with a score and a label, from its text where the feed gave none."""
    folders = JobFolders(spark, "stream_news_scoring", folder)
    weights = lexicon_weights(Feeds(spark, data_dir).lexicon)
    source = {"path": data_dir, "glob": "feed_messages*.parquet"}
    messages = V.decode_messages(read_topic(spark, V.NEWS_TOPIC, source, files_per_batch), "news").filter("reason IS NULL")
    scored = messages.withColumn("lexicon_score", lexicon_score(F.col("text"), weights)["score"]) \
        .withColumn("score", F.coalesce(F.col("score").cast("double"), "lexicon_score"))
    out = scored.select("kafka_partition", "kafka_offset", "news_id", "ticker", "ts", "lexicon_score", "score",
                        sentiment_label("score").alias("label"))
    run_until_consumed(out.writeStream.format("parquet").option("path", folders.output), folders.checkpoint)
    return read_back(spark, folders.output, out.schema)
