"""As-of lookups, percentiles and live moves where one ticker has nine tenths of all quotes (rows made up for the tests)."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotesense.operators.asof import asof_quotes

START = dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc)


def quotes(n, seed):
    """(quote_id, ticker, seconds, price) with ties, quiet hours and missing prices."""
    rng = random.Random(seed)
    return [(i, "AAA" if rng.random() < 0.9 else rng.choice(["BBB", "CCC"]),
             rng.choice([0, 7200]) + rng.randrange(900), rng.choice([None, *range(5, 40)])) for i in range(n)]


def table(rows, arrival):
    return pa.table({
        "quote_id": pa.array([r[0] for r in rows], pa.int64()), "ticker": [r[1] for r in rows],
        "ts": pa.array([START + dt.timedelta(seconds=r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
        "price": pa.array([None if r[3] is None else Decimal(r[3]) for r in rows], pa.decimal128(18, 4)),
        "received_at": pa.array([START + dt.timedelta(seconds=arrival[r[0]]) for r in rows], pa.timestamp("us", tz="UTC")),
        "kafka_partition": pa.array([0] * len(rows), pa.int32()),
        "kafka_offset": pa.array(range(len(rows)), pa.int64())})


def test_lookups_equal_brute_force(spark, tmp_path):
    rows = quotes(3000, 1)
    pq.write_table(table(rows + rows[:500], {r[0]: r[2] for r in rows}), tmp_path / "quotes.parquet")
    rng = random.Random(2)
    probes = [(i, rng.choice(["AAA", "AAA", "BBB", "CCC", "DDD", None]), rng.randrange(-600, 12000)) for i in range(800)]
    asked = spark.createDataFrame([(i, t, START + dt.timedelta(seconds=s)) for i, t, s in probes],
                                  "probe_id long, ticker string, probe_ts timestamp")
    got = {r.probe_id: r.quote_id for r in asof_quotes(asked, spark.read.parquet(str(tmp_path / "quotes.parquet"))).collect()}
    want = {}
    for i, ticker, second in probes:
        before = [(r[2], r[0]) for r in rows if r[1] == ticker and r[2] <= second and r[3] is not None]
        if before:
            want[i] = max(before)[1]
    assert got == want


def test_lookups_without_quotes_or_probes(spark):
    no_quotes = spark.createDataFrame([], "quote_id long, ticker string, ts timestamp, price decimal(18,4)")
    no_probes = spark.createDataFrame([], "probe_id long, ticker string, probe_ts timestamp")
    one = spark.createDataFrame([(1, "AAA", START)], no_probes.schema)
    assert asof_quotes(one, no_quotes).count() == asof_quotes(no_probes, no_quotes).count() == 0
