"""Watermark behaviour and batch replays on small made-up streams."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotesense import schemas
from quotesense.sources.serving import merge_keyed_files
from quotesense.sources.topics import publish_batch, read_file_topic
from quotesense.streaming import live, storage
from quotesense.streaming.runtime import stream_table

DAY = "2024-01-02"


def _write_ticks(folder, name, times, first_id):
    # Made-up quotes for the test: one ticker, price 10.
    rows = [(first_id + i, "AAA", dt.datetime.fromisoformat(f"{DAY} {t}"), Decimal("10.0000"),
             dt.datetime.fromisoformat(f"{DAY} {t}"), 0, first_id + i) for i, t in enumerate(times)]
    cols = list(zip(*rows))
    table = pa.table({
        "quote_id": pa.array(cols[0], pa.int64()), "ticker": pa.array(cols[1]),
        "ts": pa.array(cols[2], pa.timestamp("us", tz="UTC")), "price": pa.array(cols[3], pa.decimal128(18, 4)),
        "received_at": pa.array(cols[4], pa.timestamp("us", tz="UTC")),
        "kafka_partition": pa.array(cols[5], pa.int32()), "kafka_offset": pa.array(cols[6], pa.int64())})
    pq.write_table(table, f"{folder}/{name}")


def test_late_rows_drop_and_windows_close_once(spark):
    folder = tempfile.mkdtemp(prefix="quotesense-late-")
    steps = [["09:00:10", "09:01:10"], ["09:00:20", "09:10:00"], ["09:10:30"], ["09:00:30"], ["23:00:00"]]
    for i, times in enumerate(steps):
        _write_ticks(folder, f"quote_ticks-{i}.parquet", times, 10 * i)
        os.utime(f"{folder}/quote_ticks-{i}.parquet", (1_700_000_000 + i * 10,) * 2)
    quotes = stream_table(spark, folder, "quote_ticks", 1).withWatermark("ts", "2 minutes")
    bars = live.minute_bars(quotes)
    out = tempfile.mkdtemp(prefix="quotesense-late-out-")
    query = (bars.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", out + "_ck").trigger(availableNow=True).start())
    query.awaitTermination()
    counts = {r.bucket_start.strftime("%H:%M"): r.ticks for r in spark.read.parquet(out).collect()}
    assert counts == {"09:00": 2, "09:01": 1, "09:10": 2}
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p["stateOperators"])
    assert dropped == 1


def test_replaying_a_batch_leaves_sinks_unchanged(spark, sf001):
    ticks = spark.read.schema(schemas.QUOTE_TICKS).parquet(f"{sf001}/quote_ticks.parquet").limit(2000).cache()
    root = tempfile.mkdtemp(prefix="quotesense-replay-")

    quotes = ticks.select("quote_id", "ticker", "ts", "price", F.col("received_at").alias("first_received_at"))
    for _ in range(2):
        merge_keyed_files(quotes, f"{root}/serving", "quote_id", storage.reduce_quotes, lambda: F.to_date("ts"))
    served = spark.read.parquet(f"{root}/serving")
    assert served.count() == served.select("quote_id").distinct().count() == ticks.select("quote_id").distinct().count()

    for _ in range(2):
        storage.archive_new_rows(ticks, f"{root}/archive", ["kafka_partition", "kafka_offset"], "trade_date")
    archived = spark.read.parquet(f"{root}/archive")
    assert archived.count() == ticks.select("kafka_partition", "kafka_offset").distinct().count()

    storage.incremental_bars(ticks, f"{root}/store", f"{root}/bars")
    first = spark.read.parquet(f"{root}/bars").collect()
    storage.incremental_bars(ticks, f"{root}/store", f"{root}/bars")
    assert sorted(map(tuple, spark.read.parquet(f"{root}/bars").collect())) == sorted(map(tuple, first))

    transport = {"path": f"{root}/topics"}
    clean = ticks.filter(F.col("price").isNotNull()).select(
        F.col("ticker").alias("key"), "quote_id", "ticker", "ts", "price", "kafka_partition", "kafka_offset")
    for _ in range(2):
        publish_batch(clean, "clean", transport, "key", clean.columns[1:], schemas.CLEAN_QUOTE_AVRO, 7)
    assert read_file_topic(spark, "clean", transport).count() == clean.count()
