"""Values at the limits: extreme times, tiny prices, offsets in periods, short scrape intervals, silent members."""

import datetime as dt
import json
import os

import pytest
from quotesense.operators.metrics import scrape_gaps
from quotesense.operators.validation import validate_quotes
from quotesense.plans import index, prices
from quotesense.schemas import TABLES

TIME = "2025-03-03T08:00:00"


def test_no_message_stops_validation(spark):
    # Made-up messages at the limits of each field.
    sent = [(2**63 - 1, 1, "bad_ts"), (-2**63, 1, "bad_ts"), (253402300800000, 1, "bad_ts"), (TIME + "+01", 1, None),
            (TIME, 0.00004, None), (TIME, "0.00004", None), (TIME, 0, "bad_price"), (TIME, -0.00004, "bad_price"),
            (TIME, "NaN", "bad_price"), (TIME + "Z", 12.5, None)]
    rows = [(i, json.dumps({"quote_id": i + 1, "ticker": "AAA", "ts": ts, "price": price}).encode())
            for i, (ts, price, _) in enumerate(sent)]
    found = {r.i: r for r in validate_quotes(spark.createDataFrame(rows, "i int, value binary")).collect()}
    assert [found[i].reason for i in range(len(sent))] == [reason for _, _, reason in sent]
    assert found[3].ts.replace(tzinfo=None) == dt.datetime(2025, 3, 3, 7)


def test_outage_between_frequent_scrapes(spark):
    start = dt.datetime(2025, 3, 3, 8, tzinfo=dt.UTC)
    times = [start + dt.timedelta(seconds=s) for s in (*range(0, 100, 5), *range(700, 800, 5))]
    rows = [("b", m, None, t) for t in times for m in ("heap", "latency")]
    found = scrape_gaps(spark.createDataFrame(rows, "instance string, metric string, topic string, ts timestamp"))
    assert [r.seconds for r in found.collect()] == [605.0]
