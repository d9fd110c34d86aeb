"""Jobs without a SQL formulation, checked against straightforward pandas/numpy versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotesense.operators import bars as B
from quotesense.plans import index, models, monitoring
from quotesense.sources.tables import Feeds
from quotesense.streaming import live


def _moves(spark, d):
    return B.daily_moves(Feeds(spark, d).quote_ticks).toPandas()


def test_gauge_percentiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    got = monitoring.gauge_percentiles_approx(spark, odd_dir).toPandas()
    raw = Feeds(spark, odd_dir).broker_metrics.filter("kind = 'gauge' AND NOT isnan(value)").toPandas()
    raw = raw.drop_duplicates(["instance", "metric", "topic", "ts"])
    raw["day"] = pd.to_datetime(raw["ts"]).dt.date
    raw["topic"] = raw["topic"].fillna("-")
    groups = {k: sorted(g["value"]) for k, g in raw.groupby(["instance", "metric", "topic", "day"])}
    for r in got.itertuples(index=False):
        vals = groups[(r.instance, r.metric, r.topic if r.topic is not None else "-", r.day)]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(1, math.ceil(q * len(vals)))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_scrape_gaps_with_explicit_threshold(spark, sf001):
    got = monitoring.metric_scrape_gaps(spark, sf001, gap_seconds=600).toPandas()
    raw = Feeds(spark, sf001).broker_metrics.select("instance", "ts").distinct().toPandas()
    expected = set()
    for inst, g in raw.groupby("instance"):
        t = sorted(g["ts"])
        for a, b in zip(t, t[1:]):
            if (b - a).total_seconds() > 600:
                expected.add((inst, pd.Timestamp(a)))
    assert {(r.instance, pd.Timestamp(r.gap_start)) for r in got.itertuples(index=False)} == expected


def test_stream_distinct_tickers_within_tolerance(spark, sf001):
    got = live.stream_distinct_tickers_approx(spark, sf001).toPandas()
    news = Feeds(spark, sf001).news_items.toPandas()
    news = news[(news.received_at - news.ts).dt.total_seconds() <= 120]
    news["h"] = news.ts.dt.floor("h")
    exact = news.groupby("h").agg(tickers=("ticker", "nunique"))
    exact["items"] = news.drop_duplicates(["news_id", "version"]).groupby("h").size()
    for r in got.itertuples(index=False):
        key = pd.Timestamp(r.window_start)
        if exact.index.tz is not None and key.tzinfo is None:
            key = key.tz_localize("UTC")
        row = exact.loc[key]
        assert r.items == row["items"]
        assert abs(r.approx_tickers - row["tickers"]) <= max(0.05 * row["tickers"], 0.5)


def test_direction_model_scores_only_later_dates(spark, sf001):
    out = models.return_direction_model(spark, sf001)
    pdf = out.toPandas()
    assert len(pdf) > 0 and pdf["p_up"].between(0, 1).all()
    assert set(pdf["predicted_up"]) <= {0, 1} and set(pdf["actual_up"]) <= {0, 1}
    feats = models.direction_features(Feeds(spark, sf001).quote_ticks, Feeds(spark, sf001).news_items,
                                      Feeds(spark, sf001).companies).filter(F.col("label").isNotNull())
    all_dates = sorted(feats.select("bar_date").distinct().toPandas()["bar_date"])
    assert min(pdf["bar_date"]) > all_dates[int(len(all_dates) * 0.5) - 1]


def test_clusters_cover_every_traded_member_once(spark, sf001):
    out = models.return_comovement_clusters(spark, sf001).toPandas()
    assert out["ticker"].is_unique
    assert out.groupby("cluster").size().to_dict() == out.groupby("cluster")["cluster_size"].first().to_dict()


def test_models_are_deterministic_and_consistent(spark, sf001):
    a = models.return_direction_model(spark, sf001).toPandas().sort_values(["ticker", "bar_date"])
    b = models.return_direction_model(spark, sf001).toPandas().sort_values(["ticker", "bar_date"])
    # Floating-point sums may run in another order; the fitted probabilities agree closely.
    assert np.allclose(a["p_up"].to_numpy(), b["p_up"].to_numpy(), atol=1e-6)
    assert ((a["p_up"] > 0.5).astype(int) == a["predicted_up"]).all()
    c1 = models.return_comovement_clusters(spark, sf001).toPandas().sort_values("ticker")
    c2 = models.return_comovement_clusters(spark, sf001).toPandas().sort_values("ticker")
    assert c1.reset_index(drop=True).equals(c2.reset_index(drop=True))
