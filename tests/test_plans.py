"""Physical-plan properties: scans read only the columns a job needs."""

import re

import pytest

from quotesense.plans import index, prices


def scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*?Location: [^\n]*?/([a-z_]+)\.parquet", plan)


def columns_read(df, table):
    cols = set()
    for names, tbl in scans(df):
        if tbl == table:
            cols |= {re.sub(r"#\d+L?$", "", c.strip()) for c in names.split(",") if c.strip()}
    return cols


def test_bars_read_four_quote_columns_and_push_the_price_filter(spark, sf001):
    df = prices.price_bars_daily(spark, sf001)
    assert columns_read(df, "quote_ticks") == {"quote_id", "ticker", "ts", "price"}
    assert "PushedFilters: [IsNotNull(price)]" in df._jdf.queryExecution().executedPlan().toString()


def test_index_reads_only_member_shares(spark, sf001):
    df = index.index_points_daily(spark, sf001)
    assert columns_read(df, "companies") <= {"ticker", "shares"}
