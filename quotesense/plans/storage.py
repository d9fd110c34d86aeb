"""History compaction: one row per quote id in each trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotesense import schemas
from quotesense.operators.cleaning import first_copies
from quotesense.session import work_dir
from quotesense.sources.history import with_event_date
from quotesense.sources.tables import Feeds
from quotesense.sources.versions import VersionedTable

HISTORY_SCHEMA = T.StructType(schemas.QUOTE_TICKS.fields + [T.StructField("trade_date", T.DateType())])


def compact_quote_history(history: VersionedTable) -> None:
    """Compact every trade date of ``history`` in its place.

    Copies of a quote share its ts, hence its trade date, so the reduction
    (earliest received_at, then lowest partition and offset) never crosses
    dates.  The new files replace a date's old ones once all are complete; a reader sees the one or the
    other, never both or neither.  Compacting a compacted history changes nothing.
    """
    history.replace(first_copies(history.read()))


def quote_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quote table as date-partitioned history, compact it in place, and read it."""
    history = VersionedTable(spark, work_dir(spark, "quote_history_compact"), HISTORY_SCHEMA, "trade_date")
    history.replace(with_event_date(Feeds(spark, data_dir).quote_ticks, "trade_date"))
    compact_quote_history(history)
    return history.read()


# Reference SQL (DuckDB) for the tests.
QUOTE_HISTORY_COMPACT_SQL = """
SELECT quote_id, ticker, ts, price, received_at, kafka_partition, kafka_offset,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date
FROM quote_ticks
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY received_at, kafka_partition, kafka_offset) = 1
"""
