"""Batch ingestion of archived raw messages, and the reject report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.operators import validation as V
from quotesense.session import work_dir
from quotesense.sources.tables import Feeds


def stage_validated(spark: SparkSession, validated: DataFrame, out: str) -> DataFrame:
    """Write validated messages once, split into ``status=accepted`` and
    ``status=rejected`` (the quarantine, with payload and first reason).

    One pass parses every message; the staged files cut the lineage so the
    accepted side is not parsed again.  Returns the accepted rows read back.
    """
    rejected = F.col("reason").isNotNull()
    # Raw bytes are kept for the quarantine only; accepted rows carry the typed record.
    staged = (validated
              .withColumn("status", F.when(rejected, "rejected").otherwise("accepted"))
              .withColumn("value", F.when(rejected, F.col("value")))
              .withColumn("payload", F.when(rejected, F.col("payload"))))
    staged.write.mode("overwrite").partitionBy("status").parquet(out)
    schema = staged.schema
    return spark.read.schema(schema).parquet(out).filter(F.col("status") == "accepted")


def quote_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate archived raw quote messages; one typed record per quote_id.

    Rejected messages land in the quarantine under the job's working folder.
    """
    f = Feeds(spark, data_dir)
    raw = f.feed_messages.filter(F.col("topic") == V.QUOTE_TOPIC)
    accepted = stage_validated(spark, V.validate_quotes(raw), work_dir(spark, "quote_file_ingest"))
    return V.first_delivery(accepted, "quote_id", V.QUOTE_CLEAN_COLUMNS)


def news_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate archived raw news messages; one typed record per news_id."""
    f = Feeds(spark, data_dir)
    raw = f.feed_messages.filter(F.col("topic") == V.NEWS_TOPIC)
    accepted = stage_validated(spark, V.validate_news(raw), work_dir(spark, "news_file_ingest"))
    return V.first_delivery(accepted, "news_id", V.NEWS_CLEAN_COLUMNS)


def reject_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and validation outcome, with each outcome's share of the topic."""
    counts = (V.outcomes(Feeds(spark, data_dir).feed_messages)
              .groupBy("topic", "outcome").agg(F.count("*").alias("messages")))
    total = F.sum("messages").over(Window.partitionBy("topic"))
    return counts.select("topic", "outcome", "messages", (F.col("messages") / total).alias("share"))
