"""The live path from raw messages: dashboard, news scores and run metrics, over one batch, several, and a restart."""

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from quotesense.operators import validation as V
from quotesense.operators.cleaning import first_copies
from quotesense.operators.news import lexicon_scores
from quotesense.plans.ingest import reject_reason_report
from quotesense.plans.storage import HISTORY_SCHEMA, compact_quote_history
from quotesense.sources.history import with_event_date
from quotesense.sources.tables import Feeds
from quotesense.sources.versions import VersionedTable
from quotesense.streaming import dashboard
from quotesense.streaming.etl import stream_news_scoring, stream_run_metrics
from tests.compare import assert_same
from tests.test_stream_replay import _split

PARTS = 3


@pytest.fixture
def growing_dir(sf001):
    """A folder that holds the first of three files of messages; call it to add the rest."""
    folder = tempfile.mkdtemp(prefix="quotesense-live-")
    for name in ("companies", "lexicon"):
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    _split(sf001, folder, "feed_messages", "kafka_ts", PARTS, first=1)
    return folder, lambda: _split(sf001, folder, "feed_messages", "kafka_offset", PARTS) or folder


def expected_dashboard(spark, data_dir):
    f = Feeds(spark, data_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW companies AS SELECT * FROM read_parquet('{data_dir}/companies.parquet')")
    for name, topic, key, columns in (("quotes", V.QUOTE_TOPIC, "quote_id", V.QUOTE_CLEAN_COLUMNS),
                                      ("news", V.NEWS_TOPIC, "news_id", V.NEWS_CLEAN_COLUMNS)):
        accepted = V.decode_messages(f.feed_messages.filter(F.col("topic") == topic), name).filter("reason IS NULL")
        rows = V.first_delivery(accepted, key, columns).toArrow()
        con.register(name, rows)
    return con.execute(dashboard.LIVE_DASHBOARD_SQL).fetchdf()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_dashboard_of_one_batch(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(dashboard.live_dashboard_end_to_end(spark, data_dir), expected_dashboard(spark, data_dir), ["ticker", "day"])


def test_dashboard_of_many_batches_with_a_restart(spark, sf001, growing_dir, monkeypatch):
    monkeypatch.setattr(dashboard.dashboard_records, "__defaults__", (5000,))  # several parts at this size
    folder, add_rest = growing_dir
    job = tempfile.mkdtemp(prefix="quotesense-job-")
    first = dashboard.live_dashboard_end_to_end(spark, folder, 1, job).count()
    assert first > 0
    # The first file was split by time and the others by offset, so some messages come twice and in disorder.
    again = dashboard.live_dashboard_end_to_end(spark, add_rest(), 1, job)
    everything = tempfile.mkdtemp(prefix="quotesense-whole-")
    _split(sf001, everything, "feed_messages", "kafka_ts", PARTS, first=1)
    seen = spark.read.parquet(f"{everything}/feed_messages-0.parquet", f"{folder}/feed_messages-1.parquet",
                              f"{folder}/feed_messages-2.parquet")
    whole = tempfile.mkdtemp(prefix="quotesense-seen-")
    seen.write.parquet(f"{whole}/feed_messages.parquet")
    shutil.copy(f"{sf001}/companies.parquet", whole)
    assert_same(again, expected_dashboard(spark, whole), ["ticker", "day"])


def test_news_scores_of_a_stream_equal_the_batch(spark, sf001, growing_dir):
    f = Feeds(spark, sf001)
    accepted = V.decode_messages(f.feed_messages.filter(F.col("topic") == V.NEWS_TOPIC), "news").filter("reason IS NULL")
    place = F.struct("kafka_partition", "kafka_offset").cast("string")
    batch = {r.news_id: r.lexicon_score
             for r in lexicon_scores(accepted.select(place.alias("news_id"), "text"), f.lexicon).collect()}
    found = stream_news_scoring(spark, sf001).withColumn("place", place).collect()
    assert {r.place: r.lexicon_score for r in found} == batch and len(found) == len(batch)
    assert all(r.score is not None and r.label == ("positive" if r.score > 0.1 else "negative" if r.score < -0.1 else "neutral")
               for r in found)
    folder, _ = growing_dir
    job = tempfile.mkdtemp(prefix="quotesense-job-")
    once = stream_news_scoring(spark, folder, folder=job).count()
    assert stream_news_scoring(spark, folder, folder=job).count() == once > 0


@pytest.mark.parametrize("files", [None, 1])
def test_run_metrics_count_every_message_once(spark, sf001, growing_dir, files):
    folder, _ = growing_dir
    _split(sf001, folder, "feed_messages", "kafka_ts", PARTS)
    want = {}
    for r in reject_reason_report(spark, sf001).collect():
        counts = want.setdefault(r.topic, [0, 0])
        counts[r.outcome != "ok"] += r.messages
    job = tempfile.mkdtemp(prefix="quotesense-job-")
    for _ in range(2):  # the second run finds nothing new
        found = stream_run_metrics(spark, folder, files, job).collect()
        assert {r.topic: [r.accepted, r.rejected] for r in found} == want
        for r in found:
            assert r.messages == r.accepted + r.rejected and r.batches == (PARTS if files else 1)
            assert 0 < r.slowest_batch_seconds <= r.busy_seconds


def test_readers_during_compaction_see_whole_dates(spark, sf001):
    ticks = with_event_date(Feeds(spark, sf001).quote_ticks, "trade_date")
    history = VersionedTable(spark, tempfile.mkdtemp(prefix="quotesense-history-"), HISTORY_SCHEMA, "trade_date")
    history.replace(ticks)
    before = history.read()  # a reader that has planned its files, but not read them
    compact_quote_history(history)
    assert before.count() == ticks.count()
    want = first_copies(ticks).count()
    assert history.read().count() == want < ticks.count()
    compact_quote_history(history)
    assert history.read().count() == want
    # New files whose log entry is missing, as after a crash, are not seen.
    ticks.limit(5).write.partitionBy("trade_date").parquet(os.path.join(history.path, "data/version=9"))
    assert history.read().count() == want
    day = ticks.first().trade_date
    history.replace(ticks.filter(F.col("trade_date") == day).limit(3))
    assert history.read([day]).count() == 3
    assert history.read(before=2).count() == want
