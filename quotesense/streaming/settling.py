"""Live quotes held back until no earlier on-time quote can still arrive.

Spark's streaming aggregations keep every group of a micro-batch in memory until the
batch is over, so a large backlog needs memory for all of its quotes.  Here a micro-batch
is an ordinary batch job, which may spill: quotes that are settled go on at once,
and only those of the last minutes are kept for the next batch, in a snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesense.streaming.runtime import LATENESS_SECONDS, JobFolders, run_until_consumed
from quotesense.streaming.snapshots import load_snapshot, save_snapshot

HELD_QUOTE = "quote_id bigint, ticker string, ts timestamp, price decimal(18,4)"
LATENESS_MICROS = LATENESS_SECONDS * 1_000_000
MINUTE_MICROS = 60_000_000


def on_time(df: DataFrame, event: str = "ts", arrival: str = "received_at") -> DataFrame:
    """Rows received at most the allowed lateness after their event time."""
    late = F.unix_micros(arrival) - F.unix_micros(event)
    return df.filter(late <= LATENESS_MICROS)


def each_settled(quotes: DataFrame, folders: JobFolders, each: Callable[[DataFrame, int], None],
                 whole_minutes: bool = True) -> None:
    """Call ``each(settled, batch_id)`` for every micro-batch of a quote stream until it is consumed.

    ``settled`` has the on-time priced quotes, copies included, that are later than those of the
    batches before and earlier than any that can still arrive on time; with ``whole_minutes``
    only minutes that are over in this sense.  A repeated batch gets the same quotes again.
    """
    spark = quotes.sparkSession
    held_dir, limit_dir = folders.sub("state/held"), folders.sub("state/settled")
    at = F.unix_micros("ts")

    def step(batch: DataFrame, batch_id: int) -> None:
        known = load_snapshot(spark, limit_dir, batch_id, "until long").first()
        fresh = batch if known is None else batch.filter(at >= known.until)
        # The snapshot comes first, as its session plans the union: a stream's own has few partitions.
        rows = load_snapshot(spark, held_dir, batch_id, HELD_QUOTE).unionByName(fresh)
        newest = rows.agg(F.max(at)).first()[0]
        until = known.until if known is not None else None
        if newest is not None:
            until = newest - LATENESS_MICROS
            until -= until % MINUTE_MICROS if whole_minutes else 0
        each(rows.filter(at < F.lit(until).cast("long")), batch_id)
        save_snapshot(rows.filter(at >= F.lit(until).cast("long")), held_dir, batch_id)
        save_snapshot(spark.createDataFrame([] if until is None else [(until,)], "until long").coalesce(1),
                      limit_dir, batch_id)

    priced = on_time(quotes).filter(F.col("price").isNotNull()).select("quote_id", "ticker", "ts", "price")
    run_until_consumed(priced.writeStream.foreachBatch(step), folders.checkpoint)
