"""Property-based checks on generated small inputs (made up by hypothesis)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotesense import schemas
from quotesense.functions.stats import pearson
from quotesense.operators import bars as B

BASE = dt.datetime(2024, 1, 2, 8, 0, 0)

quote = st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]),
                  st.integers(min_value=0, max_value=3 * 86400),
                  st.integers(min_value=10000, max_value=1000000))


def _ticks(spark, quotes, copies):
    rows = []
    for i, (ticker, sec, price) in enumerate(quotes):
        ts = BASE + dt.timedelta(seconds=sec)
        row = (i + 1, ticker, ts, Decimal(price) / 10000, ts, 0, i)
        rows.append(row)
        if i in copies:
            rows.append(row[:5] + (1, 10_000 + i))
    return spark.createDataFrame(rows, schemas.QUOTE_TICKS)


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(quotes=st.lists(quote, min_size=1, max_size=40), copies=st.sets(st.integers(0, 39), max_size=10),
       parts=st.integers(min_value=1, max_value=5))
def test_bars_bound_their_prices_and_ignore_layout(spark, quotes, copies, parts):
    ticks = _ticks(spark, quotes, copies)
    bars = B.bars_from_ticks(ticks, "minute")
    assert bars.filter((F.col("low") > F.least("open", "close")) |
                       (F.col("high") < F.greatest("open", "close"))).count() == 0
    assert bars.agg(F.sum("ticks")).first()[0] == len(quotes)
    shuffled = B.bars_from_ticks(ticks.repartition(parts).orderBy(F.rand(7)), "minute")
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, shuffled.collect()))


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.floats(-1, 1, allow_nan=False, allow_subnormal=False),
                                st.floats(-0.5, 0.5, allow_nan=False, allow_subnormal=False)),
                      min_size=0, max_size=30))
def test_pearson_is_bounded_or_null(spark, pairs):
    df = spark.createDataFrame([(0, x, y) for x, y in pairs], "g int, x double, y double")
    r = df.agg(pearson("x", "y").alias("r")).first().r
    xs = {x for x, _ in pairs}
    ys = {y for _, y in pairs}
    if len(pairs) < 2 or len(xs) < 2 or len(ys) < 2:
        assert r is None
    else:
        assert r is not None and -1.0 <= r <= 1.0
