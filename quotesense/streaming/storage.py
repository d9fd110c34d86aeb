"""Persisting the clean feeds: serving tables, date-partitioned archives, incremental bars.

Each job consumes its feed as a stream and writes in ``foreachBatch`` with
writes that are idempotent per batch (merges on a key, anti-joins against
what is already stored), so a batch replayed after a failure leaves the
stored data unchanged and the checkpoint resumes after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesense import schemas
from quotesense.operators.bars import price_bars
from quotesense.sources.history import write_history
from quotesense.sources.serving import _path_exists, merge_keyed_files, partition_values
from quotesense.streaming.runtime import JobFolders, read_back, run_until_consumed, stream_table


def reduce_quotes(rows: DataFrame) -> DataFrame:
    """One row per quote_id; copies agree, the earliest arrival is kept as first_received_at."""
    return rows.groupBy("quote_id").agg(F.min("ticker").alias("ticker"), F.min("ts").alias("ts"),
                                        F.min("price").alias("price"),
                                        F.min("first_received_at").alias("first_received_at"))


def reduce_news(rows: DataFrame) -> DataFrame:
    """One row per news_id: the highest version (equal versions are identical copies)."""
    cols = [c for c in rows.columns if c != "news_id"]
    return rows.groupBy("news_id").agg(F.max_by(F.struct(*cols), "version").alias("r")).select("news_id", "r.*")


def quote_serving_upsert(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Serving table of clean quotes merged on quote_id; returns its final content."""
    folders = JobFolders(spark, "quote_serving_upsert", folder)
    stream = stream_table(spark, data_dir, "quote_ticks", files_per_batch).select(
        "quote_id", "ticker", "ts", "price", F.col("received_at").alias("first_received_at"))

    def each(batch: DataFrame, batch_id: int) -> None:
        # Copies of a quote share its ts, so the trade date is a function of the key.
        merge_keyed_files(batch, folders.output, "quote_id", reduce_quotes, lambda: F.to_date("ts"))

    run_until_consumed(stream.writeStream.foreachBatch(each), folders.checkpoint)
    schema = "quote_id bigint, ticker string, ts timestamp, price decimal(18,4), first_received_at timestamp"
    return read_back(spark, folders.output, schema).select("quote_id", "ticker", "ts", "price", "first_received_at")


NEWS_ID_RANGE = 1 << 16

NEWS_COLUMNS = ["news_id", "version", "ticker", "ts", "received_at", "source", "category", "headline", "text", "score"]


def news_serving_upsert(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                        folder: str | None = None) -> DataFrame:
    """Serving table of news holding each item's latest edition; returns its final content."""
    folders = JobFolders(spark, "news_serving_upsert", folder)
    stream = stream_table(spark, data_dir, "news_items", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        # News ids rise in publication order: a batch touches few id ranges.
        merge_keyed_files(batch, folders.output, "news_id", reduce_news, lambda: F.floor(F.col("news_id") / NEWS_ID_RANGE))

    run_until_consumed(stream.writeStream.foreachBatch(each), folders.checkpoint)
    return read_back(spark, folders.output, schemas.NEWS_ITEMS).select(*NEWS_COLUMNS)


def archive_new_rows(batch: DataFrame, path: str, key: list, date_col: str) -> None:
    """Append the batch's rows that the archive does not hold yet, partitioned by ``date_col``.

    A repeated row shares its event date with the stored one, so the lookup
    reads only the batch's dates of the archive (partition pruning).
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(key).withColumn(date_col, F.to_date("ts"))
    dates = partition_values(rows, date_col)
    if _path_exists(spark, path) and dates:
        stored = (spark.read.schema(rows.schema).parquet(path)
                  .filter(F.col(date_col).isin(dates))
                  .select(*key))
        rows = rows.join(stored, key, "left_anti")
    write_history(rows, path, date_col)


def quote_history_archive(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                          folder: str | None = None) -> DataFrame:
    """Clean quote stream appended to history partitioned by trade_date, each position once."""
    folders = JobFolders(spark, "quote_history_archive", folder)
    stream = stream_table(spark, data_dir, "quote_ticks", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        archive_new_rows(batch, folders.output, ["kafka_partition", "kafka_offset"], "trade_date")

    run_until_consumed(stream.writeStream.foreachBatch(each), folders.checkpoint)
    schema = T.StructType(schemas.QUOTE_TICKS.fields + [T.StructField("trade_date", T.DateType())])
    return read_back(spark, folders.output, schema)


def news_history_archive(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Clean news stream appended to history partitioned by news_date, each edition once."""
    folders = JobFolders(spark, "news_history_archive", folder)
    stream = stream_table(spark, data_dir, "news_items", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        archive_new_rows(batch, folders.output, ["news_id", "version"], "news_date")

    run_until_consumed(stream.writeStream.foreachBatch(each), folders.checkpoint)
    schema = T.StructType(schemas.NEWS_ITEMS.fields + [T.StructField("news_date", T.DateType())])
    return read_back(spark, folders.output, schema)


def incremental_bars(batch: DataFrame, quote_store: str, bars_path: str) -> None:
    """Fold a batch of quotes into stored daily bars, recomputing only the dates
    that receive new quotes.

    Priced quotes not yet in the date-partitioned quote store (by quote_id,
    looked up in the batch's dates only) are new.  The bars of their dates
    are recomputed from the stored quotes of those dates plus the new ones
    and replace those bar_date partitions; only then are the new quotes
    appended.  A crash between the two steps replays into the same state: the
    quotes are still new, and the same bars are written again.
    """
    spark = batch.sparkSession
    quotes = (batch.filter(F.col("price").isNotNull())
              .groupBy("quote_id").agg(F.min("ticker").alias("ticker"), F.min("ts").alias("ts"),
                                       F.min("price").alias("price"))
              .withColumn("bar_date", F.to_date("ts")))
    dates = partition_values(quotes, "bar_date")
    if not dates:
        return
    if _path_exists(spark, quote_store):
        stored = spark.read.schema(quotes.schema).parquet(quote_store).filter(F.col("bar_date").isin(dates))
        new = quotes.join(stored.select("quote_id"), "quote_id", "left_anti")
    else:
        stored, new = None, quotes
    new = new.persist()
    new_dates = partition_values(new, "bar_date")
    if new_dates:
        touched = new if stored is None else stored.filter(F.col("bar_date").isin(new_dates)).unionByName(new)
        (price_bars(touched, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bar_date").parquet(bars_path))
        new.write.mode("append").partitionBy("bar_date").parquet(quote_store)
    new.unpersist()


def daily_bars_incremental(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                           folder: str | None = None) -> DataFrame:
    """Stored daily bars kept correct as late quotes stream in; returns the final table."""
    folders = JobFolders(spark, "daily_bars_incremental", folder)
    stream = stream_table(spark, data_dir, "quote_ticks", files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        incremental_bars(batch, folders.sub("quotes"), folders.output)

    run_until_consumed(stream.writeStream.foreachBatch(each), folders.checkpoint)
    schema = ("ticker string, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
              "ticks bigint, bar_date date")
    return read_back(spark, folders.output, schema).select("ticker", "bar_date", "open", "high", "low", "close", "ticks")


# Reference SQL (DuckDB) for the tests: the final content of each sink.
QUOTE_SERVING_UPSERT_SQL = """
SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price, min(received_at) AS first_received_at
FROM quote_ticks GROUP BY quote_id
"""

NEWS_SERVING_UPSERT_SQL = """
SELECT news_id, version, ticker, ts, received_at, source, category, headline, text, score FROM news_items
QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY version DESC) = 1
"""

QUOTE_HISTORY_ARCHIVE_SQL = """
SELECT quote_id, ticker, ts, price, received_at, kafka_partition, kafka_offset,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date
FROM quote_ticks
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY received_at) = 1
"""

NEWS_HISTORY_ARCHIVE_SQL = """
SELECT news_id, version, ticker, ts, received_at, source, category, headline, text, score,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS news_date
FROM news_items
QUALIFY row_number() OVER (PARTITION BY news_id, version ORDER BY received_at) = 1
"""
