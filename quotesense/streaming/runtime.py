"""Stream sources, sinks and the run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotesense import schemas
from quotesense.session import use_utc, work_dir

# Rows arriving more than this after their event time are late for live views.
LATENESS = "2 minutes"
LATENESS_SECONDS = 120
ROW_LATENESS = "2 minutes 1 millisecond"
# A micro-batch reads about so many bytes of files, however large the backlog is.
BATCH_BYTES = 16 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table files ``<data_dir>/<name>*.parquet`` as a stream.

    The glob matches a single table file, a table folder of part files, or
    numbered files; it is listed again on every trigger, so files landing
    later are picked up as new micro-batches (oldest first).  A batch takes
    ``max_files_per_trigger`` files, or about ``BATCH_BYTES`` where that is unset.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


class JobFolders:
    """Working folders of a streaming job: checkpoint, output, state.

    A job started again with the same ``root`` resumes where it stopped.  Without
    one, each run starts over in a new folder.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.root = root.rstrip("/") if root else work_dir(spark, job)
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"
        self.state = f"{self.root}/state"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


STATE_PARTITIONS_KEY = "quotesense.streaming.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Shuffle (and state store) partitions for a new streaming query.

    A stream fixes its number of state partitions when it first starts; the
    batch default (often 200) makes every micro-batch visit that many state
    stores.  The cluster's parallelism is used instead unless
    ``quotesense.streaming.statePartitions`` says otherwise.
    """
    configured = spark.conf.get(STATE_PARTITIONS_KEY, None)
    if configured:
        return int(configured)
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def start_stream(writer: DataStreamWriter, spark: SparkSession | None = None):
    """Start ``writer`` with the stream's state partition count, leaving the session's
    batch setting as it was (a stream keeps the value it started with)."""
    spark = spark or SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_until_consumed(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, process everything available, and stop."""
    query = start_stream(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a sink folder holds, with a fixed schema; empty when nothing was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
