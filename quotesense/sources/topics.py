"""Message topics: a Kafka transport and an offline file transport.

``transport`` is either ``{"kafka.bootstrap.servers": ...}`` (plus any other
Kafka options) or ``{"path": folder}``.  On the file transport a topic is a
folder of Parquet files with the columns a Kafka source delivers (topic,
key, value, partition, offset, timestamp, renamed as in the stored raw
table), so jobs run unchanged on both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.avro.functions import from_avro, to_avro

from quotesense import schemas
from quotesense.session import use_utc


def _is_kafka(transport: dict) -> bool:
    return any(k.startswith("kafka.") for k in transport)


def read_topic(spark: SparkSession, topic: str, transport: dict, max_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages of ``topic`` as (topic, kafka_partition, kafka_offset, kafka_ts, key, value)."""
    use_utc(spark)
    if _is_kafka(transport):
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in transport.items():
            reader = reader.option(k, v)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                          "key", "value")
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    glob = transport.get("glob")
    path = f"{transport['path'].rstrip('/')}/{glob}" if glob else transport["path"]
    return reader.parquet(path).filter(F.col("topic") == topic)


def kafka_records(records: DataFrame, key_col: str | None, value_cols, avro_schema: str | None = None) -> DataFrame:
    """Key and value columns as a Kafka sink expects them: Avro by ``avro_schema``, JSON of ``value_cols`` without one.

    Avro needs the spark-avro package on the session; Spark raises an error where it is missing.
    """
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    if avro_schema:
        fields = [f["name"] for f in json.loads(avro_schema)["fields"]]
        value = to_avro(F.struct(*fields), avro_schema)
    else:
        value = F.to_json(F.struct(*value_cols))
    return records.select(key.alias("key"), value.alias("value"))


def publish_batch(records: DataFrame, topic: str, transport: dict, key_col: str | None,
                  value_cols, avro_schema: str | None, batch_id: int) -> None:
    """Publish one micro-batch of clean records to ``topic``.

    Kafka: a keyed Avro record each, or JSON where no ``avro_schema`` is given (the broker's
    sink is at-least-once, so consumers deduplicate by id).  File transport: Avro files written with
    the fixed Avro schema into a folder per batch, overwritten on replay, so a
    replayed batch leaves the topic unchanged.
    """
    if _is_kafka(transport):
        out = kafka_records(records, key_col, value_cols, avro_schema).write.format("kafka").option("topic", topic)
        for k, v in transport.items():
            out = out.option(k, v)
        out.save()
        return
    target = f"{transport['path'].rstrip('/')}/{topic}/batch={batch_id}"
    writer = records.write.mode("overwrite").format("org.apache.spark.sql.avro.AvroFileFormat")
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(target)


def read_file_topic(spark: SparkSession, topic: str, transport: dict) -> DataFrame:
    """Read back every batch of a file-transport topic."""
    return (spark.read.format("org.apache.spark.sql.avro.AvroFileFormat")
            .load(f"{transport['path'].rstrip('/')}/{topic}"))


def stream_clean_topic(spark: SparkSession, topic: str, transport: dict, kind: str,
                       max_per_trigger: int | None = None) -> DataFrame:
    """Stream the clean records of one feed (``quotes`` or ``news``), with position and broker time of their raw messages."""
    clean = schemas.CLEAN_QUOTE if kind == "quotes" else schemas.CLEAN_NEWS
    schema = T.StructType([*clean.fields, *(f for f in schemas.FEED_MESSAGES.fields if f.name.startswith("kafka_"))])
    if _is_kafka(transport):
        messages = read_topic(spark, topic, transport, max_per_trigger)
        avro_schema = schemas.CLEAN_QUOTE_AVRO if kind == "quotes" else schemas.CLEAN_NEWS_AVRO
        return messages.select(from_avro(F.col("value"), avro_schema).alias("r")).select(
            *(f"r.{name}" for name in schema.names))
    reader = spark.readStream.format("org.apache.spark.sql.avro.AvroFileFormat").schema(schema)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(f"{transport['path'].rstrip('/')}/{topic}/*").select(*schema.names)


def publish_topic(records: DataFrame, topic: str, transport: dict, checkpoint: str, key_col: str | None,
                  value_cols, avro_schema: str | None = None, trigger: dict | None = None):
    """Start a streaming query that publishes ``records`` to ``topic``.

    Each micro-batch goes through ``publish_batch``; the checkpoint makes the
    query resume after the last published batch.  Returns the running query.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, topic, transport, key_col, value_cols, avro_schema, batch_id)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
