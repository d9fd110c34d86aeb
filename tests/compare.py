"""Helpers to compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["companies", "company_profiles", "lexicon", "quote_ticks", "news_items", "feed_messages", "broker_metrics"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_localize(None) if ts.tzinfo else ts
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-6, abs_=1e-9):
    columns = list(spark_df.columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(expected.to_dict("records"), columns)
    kidx = [columns.index(k) for k in key]
    def kf(row):
        return tuple((row[i] is None, str(row[i])) for i in kidx)
    got.sort(key=kf)
    want.sort(key=kf)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if a is None or b is None:
                assert a is None and b is None, f"{c}: {a!r} != {b!r} in {g} vs {w}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
