"""Streaming jobs replayed over the stored tables must agree with batch definitions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotesense.operators import bars as B
from quotesense.operators.validation import outcomes
from quotesense.sources.tables import Feeds
from quotesense.streaming import etl, live
from tests.compare import assert_same

def on_time():
    return (F.unix_micros("received_at") - F.unix_micros("ts")) <= 120_000_000


def _max_ts(df, col="ts"):
    return df.agg(F.max(col)).first()[0]


def test_stream_price_bars_equal_batch_bars_of_on_time_rows(spark, sf001):
    f = Feeds(spark, sf001)
    got = live.stream_price_bars(spark, sf001)
    want = B.bars_from_ticks(f.quote_ticks.filter(on_time()), "minute")
    cutoff = _max_ts(f.quote_ticks) - dt.timedelta(minutes=3)
    settled = F.col("bucket_start") <= F.lit(cutoff)
    assert_same(got.filter(settled), want.filter(settled).toPandas(), ["ticker", "bucket_start"])
    # Bars past the cutoff may be missing, but any present bar is right.
    extra = got.filter(~settled).join(want, ["ticker", "bucket_start", "open", "high", "low", "close", "ticks"],
                                      "left_anti")
    assert extra.count() == 0


def test_stream_sentiment_windows_equal_batch(spark, sf001):
    f = Feeds(spark, sf001)
    got = live.stream_sentiment_windows(spark, sf001)
    news = f.news_items.filter(on_time()).dropDuplicates(["news_id", "version"])
    want = live.sentiment_windows(news)
    cutoff = _max_ts(f.news_items) - dt.timedelta(hours=1, minutes=3)
    settled = F.col("window_start") <= F.lit(cutoff)
    assert_same(got.filter(settled), want.filter(settled).toPandas(), ["ticker", "window_start"])


def test_stream_related_news_equal_batch(spark, sf001):
    f = Feeds(spark, sf001)
    got = live.stream_related_news(spark, sf001)
    news = f.news_items.filter(on_time()).dropDuplicates(["news_id", "version"])
    quotes = f.quote_ticks.filter(on_time() & F.col("price").isNotNull()).dropDuplicates(["quote_id"])
    want = live.related_quotes(news, quotes)
    cutoff = _max_ts(f.quote_ticks) - dt.timedelta(minutes=8)
    settled_ids = news.filter(F.col("ts") <= F.lit(cutoff)).select("news_id", "version")
    assert_same(got.join(settled_ids, ["news_id", "version"]),
                want.join(settled_ids, ["news_id", "version"]).toPandas(), ["news_id", "version"])


def test_stream_reject_counts_equal_batch(spark, sf001):
    f = Feeds(spark, sf001)
    got = live.stream_reject_counts(spark, sf001)
    want = (outcomes(f.feed_messages).groupBy("topic", "outcome", F.window("kafka_ts", "1 minute").start.alias("window_start"))
            .agg(F.count("*").alias("messages")))
    cutoff = _max_ts(f.feed_messages, "kafka_ts") - dt.timedelta(minutes=3)
    settled = F.col("window_start") <= F.lit(cutoff)
    assert_same(got.filter(settled), want.filter(settled).toPandas(), ["topic", "outcome", "window_start"])


def test_stream_latest_quotes_equal_batch(spark, sf001):
    f = Feeds(spark, sf001)
    got = live.stream_latest_quotes(spark, sf001)
    want = live.latest_by_ticker(f.quote_ticks)
    assert_same(got, want.toPandas(), ["ticker"])


@pytest.mark.parametrize("job,count_topic", [(etl.quote_stream_etl, "mkt.quotes.raw"),
                                             (etl.news_stream_etl, "mkt.news.raw")])
def test_stream_etl_publishes_every_accepted_message(spark, sf001, job, count_topic):
    f = Feeds(spark, sf001)
    got = job(spark, sf001)
    ok = outcomes(f.feed_messages).filter((F.col("topic") == count_topic) & (F.col("outcome") == "ok"))
    assert got.count() == ok.count()
    assert got.select("kafka_partition", "kafka_offset").distinct().count() == ok.count()
