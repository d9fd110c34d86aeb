"""Streaming jobs over several micro-batches, and resuming after a stop.

The stored tables are split by arrival time into numbered files in a scratch
folder; streaming one file per trigger replays the feed in arrival order.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotesense.operators import bars as B
from quotesense.operators.cleaning import latest_news
from quotesense.sources.tables import Feeds
from quotesense.streaming import alerts, live, storage
from quotesense.streaming.runtime import JobFolders, stream_table
from tests.compare import assert_same

PARTS = 4


def _split(src: str, dst: str, name: str, order: str, parts: int, first=None):
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(order)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chosen = range(parts) if first is None else range(first)
    base = 1_700_000_000
    for i in chosen:
        path = f"{dst}/{name}-{i}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (base + i * 10, base + i * 10))


@pytest.fixture(scope="module")
def split_dir(sf001):
    dst = tempfile.mkdtemp(prefix="quotesense-replay-")
    for name, order in [("quote_ticks", "received_at"), ("news_items", "received_at"),
                        ("broker_metrics", "ts"), ("feed_messages", "kafka_ts")]:
        _split(sf001, dst, name, order, PARTS)
    for name in ["companies", "lexicon"]:
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), f"{dst}/{name}.parquet")
    return dst


def on_time():
    return (F.unix_micros("received_at") - F.unix_micros("ts")) <= 120_000_000


def test_replayed_spike_alerts_equal_batch(spark, sf001, split_dir):
    f = Feeds(spark, sf001)
    got = alerts.stream_price_spike_alerts(spark, split_dir, files_per_batch=1)
    bars = B.bars_from_ticks(f.quote_ticks.filter(on_time()), "minute")
    w = Window.partitionBy("ticker").orderBy("bucket_start")
    prev = F.lag(F.struct("bucket_start", "close")).over(w)
    j = bars.select("ticker", "bucket_start", "close", prev.alias("p"))
    prev_close = F.when(F.to_date("p.bucket_start") == F.to_date("bucket_start"), F.col("p.close"))
    want = (j.select("ticker", "bucket_start", prev_close.alias("prev_close"), "close",
                     (F.col("close").cast("double") / prev_close.cast("double") - 1).alias("ret"))
            .filter(F.abs("ret") > 0.05))
    cutoff = f.quote_ticks.agg(F.max("ts")).first()[0] - dt.timedelta(minutes=3)
    settled = F.col("bucket_start") <= F.lit(cutoff)
    assert_same(got.filter(settled), want.filter(settled).toPandas(), ["ticker", "bucket_start"])


def test_replayed_news_alerts_equal_batch(spark, sf001, split_dir):
    f = Feeds(spark, sf001)
    got = alerts.stream_news_alerts(spark, split_dir, files_per_batch=1)
    strong = (f.news_items.join(f.companies.select("ticker"), "ticker", "left_semi")
              .filter(F.abs(F.col("score")) >= 0.8))
    want = (strong.groupBy("news_id", "version")
            .agg(F.min("ticker").alias("ticker"), F.min("ts").alias("ts"), F.min("score").alias("score"),
                 F.min("received_at").alias("received_at"))
            .select("news_id", "version", "ticker", "ts", "score",
                    F.when(F.col("score") > 0, "positive").otherwise("negative").alias("label"), "received_at"))
    assert_same(got, want.toPandas(), ["news_id", "version"])


def test_replayed_serving_tables_equal_batch(spark, sf001, split_dir):
    f = Feeds(spark, sf001)
    quotes = storage.quote_serving_upsert(spark, split_dir, files_per_batch=1)
    want_q = (f.quote_ticks.groupBy("quote_id")
              .agg(F.min("ticker").alias("ticker"), F.min("ts").alias("ts"), F.min("price").alias("price"),
                   F.min("received_at").alias("first_received_at")))
    assert_same(quotes, want_q.toPandas(), ["quote_id"])
    news = storage.news_serving_upsert(spark, split_dir, files_per_batch=1)
    assert_same(news, latest_news(f.news_items).select(*storage.NEWS_COLUMNS).toPandas(), ["news_id"])


def test_replayed_archive_and_incremental_bars(spark, sf001, split_dir):
    f = Feeds(spark, sf001)
    archived = storage.quote_history_archive(spark, split_dir, files_per_batch=1)
    assert archived.count() == f.quote_ticks.select("kafka_partition", "kafka_offset").distinct().count()
    assert archived.select("kafka_partition", "kafka_offset").distinct().count() == archived.count()
    bars = storage.daily_bars_incremental(spark, split_dir, files_per_batch=1)
    assert_same(bars, B.bars_from_ticks(f.quote_ticks, "day").toPandas(), ["ticker", "bar_date"])


def test_live_index_resumes_from_checkpoint(spark, sf001):
    """Stop after half the files, add the rest, restart: same result as one run."""
    src = tempfile.mkdtemp(prefix="quotesense-resume-")
    _split(sf001, src, "quote_ticks", "received_at", PARTS, first=PARTS // 2)
    companies = Feeds(spark, sf001).companies
    folders = JobFolders(spark, "resume", root=tempfile.mkdtemp(prefix="quotesense-resume-job-"))

    def run():
        bars = live.minute_bars(live.live_quotes(stream_table(spark, src, "quote_ticks", 1)))
        alerts.live_index(bars, companies, folders)

    run()
    first_part = spark.read.parquet(folders.output).count()
    full = tempfile.mkdtemp(prefix="quotesense-resume-all-")
    _split(sf001, full, "quote_ticks", "received_at", PARTS)
    pq.write_table(pq.read_table(f"{sf001}/companies.parquet"), f"{full}/companies.parquet")
    for i in range(PARTS // 2, PARTS):
        os.link(f"{full}/quote_ticks-{i}.parquet", f"{src}/quote_ticks-{i}.parquet")
        os.utime(f"{src}/quote_ticks-{i}.parquet", (1_800_000_000 + i, 1_800_000_000 + i))
    run()
    resumed = spark.read.parquet(folders.output).select("bucket_start", "points")
    once = alerts.stream_index_points(spark, full, files_per_batch=1)
    assert first_part > 0
    assert resumed.count() == resumed.select("bucket_start").distinct().count()
    assert_same(resumed, once.toPandas(), ["bucket_start"])


def test_compaction_is_idempotent(spark, sf001):
    from quotesense.plans.storage import HISTORY_SCHEMA, compact_quote_history
    from quotesense.sources.history import with_event_date
    from quotesense.sources.versions import VersionedTable
    history = VersionedTable(spark, tempfile.mkdtemp(prefix="quotesense-compact-"), HISTORY_SCHEMA, "trade_date")
    history.replace(with_event_date(Feeds(spark, sf001).quote_ticks, "trade_date"))
    compact_quote_history(history)
    v2 = history.read()
    compact_quote_history(history)
    v3 = history.read()
    assert v2.count() == v2.select("quote_id").distinct().count()
    assert v2.exceptAll(v3).count() == 0 and v3.exceptAll(v2).count() == 0


def test_replayed_news_archive_keeps_every_edition_once(spark, sf001, split_dir):
    got = storage.news_history_archive(spark, split_dir, files_per_batch=1)
    news = Feeds(spark, sf001).news_items
    assert got.count() == news.select("news_id", "version").distinct().count()
    assert got.filter(F.col("news_date") != F.to_date("ts")).count() == 0


def _made_up_quotes(folder, number, rows):
    """Write made-up quotes (quote_id, ts, received_at) of one ticker as the next file of a stream."""
    utc = dt.timezone.utc
    at = [[dt.datetime(2024, 1, 2, 9, tzinfo=utc) + dt.timedelta(seconds=r[k]) for r in rows] for k in (1, 2)]
    table = pa.table({
        "quote_id": pa.array([r[0] for r in rows], pa.int64()), "ticker": ["AAA"] * len(rows),
        "ts": pa.array(at[0], pa.timestamp("us", tz="UTC")),
        "price": pa.array([Decimal(r[0]) for r in rows], pa.decimal128(18, 4)),
        "received_at": pa.array(at[1], pa.timestamp("us", tz="UTC")),
        "kafka_partition": pa.array([0] * len(rows), pa.int32()),
        "kafka_offset": pa.array([r[0] for r in rows], pa.int64())})
    path = f"{folder}/quote_ticks-{number}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


@pytest.mark.parametrize("job,count", [(live.stream_price_bars, lambda r: r.ticks)
                                       ])
def test_restarted_job_keeps_rows_at_the_limit(spark, job, count):
    data, folder = tempfile.mkdtemp(prefix="quotesense-limit-"), tempfile.mkdtemp(prefix="quotesense-job-")
    _made_up_quotes(data, 0, [(1, 0, 0), (2, 130, 130)])
    job(spark, data, folder=folder)
    # Quote 3 is exactly two minutes late, and arrives at the same time as quote 2 before it.
    _made_up_quotes(data, 1, [(3, 10, 130), (4, 7200, 7200), (5, 20000, 20000)])
    got = job(spark, data, folder=folder)
    assert sum(count(r) for r in got.collect() if "ts" not in got.columns or r.quote_id < 5) == 4
