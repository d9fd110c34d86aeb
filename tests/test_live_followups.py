"""Live index contributions, news sessions and late monitoring samples, over one and several micro-batches."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotesense.sources.tables import Feeds
from quotesense.streaming import alerts, live
from tests.compare import assert_same
from tests.test_stream_replay import _split

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 2, 9, tzinfo=UTC)


def _parts(source, names, first=None, into=None):
    folder = into or tempfile.mkdtemp(prefix="quotesense-parts-")
    for name in names:
        _split(source, folder, name, "received_at", 3, first)
    if not into:
        pq.write_table(pq.read_table(f"{source}/companies.parquet"), f"{folder}/companies.parquet")
    return folder


@pytest.fixture(scope="module")
def contributions(spark, sf001):
    return alerts.stream_index_contribution(spark, sf001).toPandas()


def test_contributions_add_up_to_the_index(spark, sf001, contributions):
    points = alerts.stream_index_points(spark, sf001).toPandas().sort_values("bucket_start").set_index("bucket_start").points
    by_minute = contributions.groupby("bucket_start")
    moves = points.diff().dropna()
    assert len(moves) and set(moves.index) == set(by_minute.groups)
    assert (by_minute.points_change.sum() - moves).abs().max() < 1e-6
    assert set(by_minute.size()) == {Feeds(spark, sf001).companies.count()}
    shares = contributions.dropna(subset="share_of_move").groupby("bucket_start").share_of_move.sum()
    assert len(shares) and (shares - 1).abs().max() < 1e-6


def test_contributions_do_not_depend_on_batches_or_restarts(spark, sf001, contributions):
    key = ["ticker", "bucket_start"]
    data, folder = _parts(sf001, ["quote_ticks"], first=2), tempfile.mkdtemp(prefix="quotesense-job-")
    alerts.stream_index_contribution(spark, data, files_per_batch=1, folder=folder)
    rest = _parts(sf001, ["quote_ticks"])
    os.link(f"{rest}/quote_ticks-2.parquet", f"{data}/quote_ticks-2.parquet")
    assert_same(alerts.stream_index_contribution(spark, data, folder=folder), contributions, key)


def _sessions(rows, pause=dt.timedelta(minutes=30)):
    """Sessions by a walk over all items in order: ticker, start, end, items, mean score."""
    found, open_runs = [], {}
    for ticker, ts, score in sorted(rows, key=lambda r: r[1]):
        run = open_runs.get(ticker)
        if run is None or ts - run[-1][0] > pause:
            run = open_runs[ticker] = []
            found.append((ticker, run))
        run.append((ts, score))
    for ticker, run in found:
        scores = [float(s) for _, s in run if s is not None]
        yield (ticker, run[0][0]), (run[-1][0], len(run), round(sum(scores) / len(scores), 9) if scores else None)


@pytest.mark.parametrize("batches", ["one", "many", "restart"])
@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_news_sessions_equal_a_walk(spark, request, source, batches):
    source = request.getfixturevalue(source)
    news = Feeds(spark, source).news_items
    late = F.unix_micros("received_at") - F.unix_micros("ts") > 120_000_000
    items = {(r.news_id, r.version): (r.ticker, r.ts, r.score) for r in news.filter(~late).collect()}
    expected = dict(_sessions(items.values()))
    if batches == "one":
        got = live.stream_news_sessions(spark, source)
    else:
        data, folder = _parts(source, ["news_items"], first=2), tempfile.mkdtemp(prefix="quotesense-job-")
        if batches == "restart":
            live.stream_news_sessions(spark, data, files_per_batch=1, folder=folder)
        os.link(f"{_parts(source, ['news_items'])}/news_items-2.parquet", f"{data}/news_items-2.parquet")
        got = live.stream_news_sessions(spark, data, files_per_batch=1, folder=folder)
    rows = got.collect()
    found = {(r.ticker, r.session_start): (r.session_end, r["items"], None if r.mean_score is None else round(r.mean_score, 9))
             for r in rows}
    assert len(found) == len(rows)
    assert found.items() <= expected.items()
    settled = max(ts for _, ts, _ in items.values()) - dt.timedelta(minutes=32)
    assert {k for k, v in expected.items() if v[0] < settled} <= found.keys()


def _made_up_samples(folder, number, samples):
    """Write made-up samples (second, value) of one counter as the next file of a stream."""
    n = len(samples)
    table = pa.table({"ts": pa.array([START + dt.timedelta(seconds=s) for s, _ in samples], pa.timestamp("us", tz="UTC")),
                      "instance": ["broker-1"] * n, "metric": ["messages_in_total"] * n, "kind": ["counter"] * n,
                      "topic": pa.array([None] * n, pa.string()), "value": pa.array([v for _, v in samples], pa.float64())})
    path = f"{folder}/broker_metrics-{number}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)
