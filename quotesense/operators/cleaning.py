"""Reduce the archived feeds to one row per quote and per news item.

The archive holds sink replays (same position twice) and producer retries
(same quote at a new position).  Every analysis starts from these reductions.
Both are single hash aggregations on an id with partial aggregation, so they
scale with the data and are immune to ticker skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def unique_quotes(ticks: DataFrame) -> DataFrame:
    """One row per ``quote_id`` with its earliest ``received_at``.

    Copies of a quote agree on ticker, ts and price, so taking the minimum of
    each is deterministic and equals any copy (a NULL price stays NULL).
    """
    return (ticks.groupBy("quote_id")
            .agg(F.min("ticker").alias("ticker"),
                 F.min("ts").alias("ts"),
                 F.min("price").alias("price"),
                 F.min("received_at").alias("received_at")))


def priced_quotes(ticks: DataFrame) -> DataFrame:
    """Unique quotes that carry a price: the input of bars and price lookups."""
    return unique_quotes(ticks.filter(F.col("price").isNotNull()))


def first_copies(ticks: DataFrame) -> DataFrame:
    """One row per ``quote_id``: the copy with the earliest received_at, then the
    lowest partition, then the lowest offset, all columns kept."""
    order = F.struct("received_at", "kafka_partition", "kafka_offset")
    cols = [c for c in ticks.columns if c != "quote_id"]
    best = F.min_by(F.struct(*cols), order)
    return ticks.groupBy("quote_id").agg(best.alias("r")).select("quote_id", "r.*")


def latest_news(news: DataFrame, *columns: str) -> DataFrame:
    """One row per ``news_id``: its highest version (copies of an edition are equal).

    Name the ``columns`` a caller needs: only those are carried through the
    reduction, so a job that needs the score never reads the long texts.
    """
    if columns:
        news = news.select("news_id", "version", *[c for c in columns if c not in ("news_id", "version")])
    cols = [c for c in news.columns if c != "news_id"]
    return (news.groupBy("news_id")
            .agg(F.max_by(F.struct(*cols), F.col("version")).alias("r"))
            .select("news_id", "r.*"))
