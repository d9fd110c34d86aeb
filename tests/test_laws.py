"""Properties every result must have, checked on the regular and the odd data."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotesense.plans import (index, ingest, models
                               )
from quotesense.sources.tables import Feeds


def test_weights_and_contributions_add_up(spark, sf001):
    w = index.index_member_weights(spark, sf001).groupBy("bar_date").agg(F.sum("weight").alias("s"))
    assert w.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    contrib = index.index_contribution(spark, sf001).groupBy("bar_date").agg(F.sum("points_change").alias("c"))
    pts = index.index_points_daily(spark, sf001)
    moves = pts.select("bar_date", (F.col("points") - F.lag("points").over(Window.orderBy("bar_date"))).alias("d"))
    j = contrib.join(moves, "bar_date")
    assert j.count() > 0 and j.filter(F.abs(F.col("c") - F.col("d")) > 1e-6).count() == 0
    first = pts.orderBy("bar_date").first()
    assert first.points == 1000.0


def test_accepted_plus_quarantined_equals_input(spark, odd_dir):
    import tempfile

    from quotesense.operators.validation import validate_news, validate_quotes
    for topic, validate in (("mkt.quotes.raw", validate_quotes), ("mkt.news.raw", validate_news)):
        raw = Feeds(spark, odd_dir).feed_messages.filter(F.col("topic") == topic)
        out = tempfile.mkdtemp(prefix="quotesense-stage-")
        accepted = ingest.stage_validated(spark, validate(raw), out).count()
        rejected = spark.read.parquet(out).filter(F.col("status") == "rejected")
        assert rejected.filter(F.col("reason").isNull()).count() == 0
        assert rejected.filter(F.col("value").isNull() & F.col("reason").isNull()).count() == 0
        assert accepted + rejected.count() == raw.count()


def test_news_score_model_beats_the_mean(spark, sf001):
    f = Feeds(spark, sf001)
    pred = models.news_score_model(spark, sf001)
    from quotesense.operators.cleaning import latest_news
    latest = latest_news(f.news_items, "score")
    held = pred.join(latest.filter((F.col("news_id") % 5 == 0) & F.col("score").isNotNull()), "news_id")
    mean = latest.filter((F.col("news_id") % 5 != 0) & F.col("score").isNotNull()).agg(
        F.avg(F.col("score").cast("double"))).first()[0]
    r = held.agg(F.avg(F.abs(F.col("predicted") - F.col("score").cast("double"))).alias("m"),
                 F.avg(F.abs(F.lit(mean) - F.col("score").cast("double"))).alias("b")).first()
    assert r.m < 0.9 * r.b
    assert pred.filter((F.col("predicted") < -1) | (F.col("predicted") > 1)).count() == 0
    again = models.news_score_model(spark, sf001)
    assert again.join(pred, ["news_id", "predicted"]).count() == pred.count()
