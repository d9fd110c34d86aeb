"""Serving tables keyed by an id, merged (upserted) per micro-batch.

Two stores follow one rule -- merge a batch on its key so that replays and
retries never create duplicates:

* ``merge_keyed_files``: a Parquet table partitioned by a function of the
  key.  A batch rewrites only the partitions its keys fall into.
* ``merge_jdbc``: a relational table.  The batch goes to a staging table with
  Spark's JDBC writer, and one ``MERGE`` statement on the key applies it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in a micro-batch (a handful of
    dates or id ranges), used as an explicit partition filter."""
    return [r[0] for r in df.select(column).distinct().collect()]


def merge_keyed_files(batch: DataFrame, path: str, key: str, reduce_rows: Callable[[DataFrame], DataFrame],
                      partition_of: Callable[[], F.Column]) -> None:
    """Merge ``batch`` into the keyed Parquet table at ``path``.

    ``partition_of()`` gives each row's storage partition and must depend on
    the key only (all copies of a key land in one partition), e.g. the event
    date of a quote or the range of a rising news id.  A batch then rewrites
    just the partitions it touches: their current rows and the batch are
    reduced per key by ``reduce_rows``, lineage is cut with ``checkpoint()``
    (the partitions are read from the table they replace), and they are
    replaced with dynamic partition overwrite.  ``reduce_rows`` must be
    idempotent, which makes a replayed batch harmless.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn(PART, partition_of())
    touched = partition_values(incoming, PART)
    if not touched:
        return
    if _path_exists(spark, path):
        current = spark.read.schema(incoming.schema).parquet(path).filter(F.col(PART).isin(touched))
        rows = current.unionByName(incoming)
    else:
        rows = incoming
    merged = reduce_rows(rows.drop(PART)).withColumn(PART, partition_of()).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def read_keyed_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(PART)


def one_row_per_key(rows: DataFrame, keys: list, latest_by: str | None = None) -> DataFrame:
    """One row for each value of ``keys``: that with the largest ``latest_by``, or any if copies are equal."""
    if latest_by is None:
        return rows.dropDuplicates(keys)
    best = F.max_by(F.struct(*rows.columns), F.struct(latest_by))
    return rows.groupBy(*keys).agg(best.alias("_row")).select("_row.*")


def merge_jdbc(batch: DataFrame, url: str, table: str, keys: list, columns: list,
               properties: dict | None = None, when_matched: str | None = None) -> None:
    """Upsert ``batch`` into a relational table with a staging table and MERGE.

    ``when_matched`` is an optional SQL condition (on ``t`` target and ``s``
    source) under which a matched row is updated, e.g. ``s.version > t.version``;
    without it matched rows are left alone (insert-only merge).
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    batch.select(*columns).write.mode("overwrite").jdbc(url, staging, properties=props)
    on = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
    cols = ", ".join(f'"{c}"' for c in columns)
    vals = ", ".join(f's."{c}"' for c in columns)
    update = ""
    if when_matched:
        sets = ", ".join(f'"{c}" = s."{c}"' for c in columns if c not in keys)
        update = f" WHEN MATCHED AND {when_matched} THEN UPDATE SET {sets}"
    statement = (f"MERGE INTO {table} t USING {staging} s ON {on}{update} "
                 f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")
    jvm = batch.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()


def read_sql_table(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                   lower: int | None = None, upper: int | None = None, partitions: int = 8,
                   properties: dict | None = None) -> DataFrame:
    """Read a serving table, split into ``partitions`` range reads on ``split_column``."""
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def write_sql_table(records: DataFrame, url: str, table: str, keys: list, columns: list, checkpoint: str,
                    properties: dict | None = None, when_matched: str | None = None, trigger: dict | None = None,
                    latest_by: str | None = None):
    """Start a streaming query that upserts each micro-batch into a relational table.

    Every batch is reduced to one row per key before the MERGE, so a replayed
    batch matches existing keys and inserts nothing new.  Where rows of a key differ,
    name the column, such as ``version``, whose largest value decides.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_jdbc(one_row_per_key(batch, keys, latest_by), url, table, keys, columns, properties, when_matched)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
