"""Per-batch state snapshots for ``foreachBatch`` jobs.

Some live views need state after a streaming aggregation (where Spark allows
no further stateful operator), e.g. each member's last close for the live
index.  Such jobs keep that state as a small table written once per
micro-batch under ``v=<batch id>``; batch b reads the snapshot of batch b - 1
and writes its own.  A replayed batch therefore starts from the same state
and rewrites the same output, which makes replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_snapshot(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """State as left by the batch before ``batch_id`` (empty before the first batch)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={batch_id - 1}")


def save_snapshot(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/v={batch_id}")


def write_batch_output(df: DataFrame, folder: str, batch_id: int, partition_by=None) -> None:
    """A batch's output under ``batch=<id>``, replaced when the batch is replayed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/batch={batch_id}")
