"""Live jobs over a backlog of quotes: what they keep between batches, and news in busy minutes (rows made up for the tests)."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from quotesense.streaming import live

START = dt.datetime(2024, 1, 2, 9, tzinfo=dt.timezone.utc)


def at(second):
    return START + dt.timedelta(seconds=second)


def test_news_reactions_equal_brute_force(spark):
    rng = random.Random(7)
    quotes = [(i, rng.choice(["AAA", "AAA", "BBB"]), rng.choice([0, 3000]) + rng.randrange(900), Decimal(rng.randrange(5, 40)))
              for i in range(600)]
    news = [(i, 1, rng.choice(["AAA", "BBB", "CCC"]), rng.randrange(-400, 4200)) for i in range(300)]
    got = live.related_quotes(
        spark.createDataFrame([(i, v, t, at(s)) for i, v, t, s in news], "news_id long, version int, ticker string, ts timestamp"),
        spark.createDataFrame([(i, t, at(s), p) for i, t, s, p in quotes],
                              "quote_id long, ticker string, ts timestamp, price decimal(18,4)"))
    want = {}
    for i, _, ticker, second in news:
        near = sorted((s, q, p) for q, t, s, p in quotes if t == ticker and second < s <= second + 300)
        want[i] = (len(near), near[0][2] if near else None, near[-1][2] if near else None)
    assert {r.news_id: (r.quotes_after, r.first_price, r.last_price) for r in got.collect()} == want
