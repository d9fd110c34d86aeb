"""Explicit schemas of the stored feeds; nothing is ever inferred."""

from pyspark.sql import types as T

COMPANIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shares", T.LongType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DecimalType(5, 4)),
])

QUOTE_TICKS = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

NEWS_ITEMS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.DecimalType(5, 4)),
])

FEED_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

BROKER_METRICS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

COMPANY_PROFILES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("sector", T.StringType()),
    T.StructField("free_float", T.DecimalType(5, 4)),
])

TABLES = {
    "companies": COMPANIES,
    "company_profiles": COMPANY_PROFILES,
    "lexicon": LEXICON,
    "quote_ticks": QUOTE_TICKS,
    "news_items": NEWS_ITEMS,
    "feed_messages": FEED_MESSAGES,
    "broker_metrics": BROKER_METRICS,
}

# Clean records as published on the clean topics (and archived).
CLEAN_QUOTE = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DecimalType(18, 4)),
])

CLEAN_NEWS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.DecimalType(5, 4)),
])

# Avro schemas of the records published on the clean topics: the message key
# (ticker), the clean record, and the position and broker time of its raw message.
CLEAN_QUOTE_AVRO = """{
  "type": "record", "name": "CleanQuote", "namespace": "quotesense",
  "fields": [
    {"name": "key", "type": ["null", "string"], "default": null},
    {"name": "quote_id", "type": "long"},
    {"name": "ticker", "type": "string"},
    {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 4}},
    {"name": "kafka_partition", "type": "int"},
    {"name": "kafka_offset", "type": "long"},
    {"name": "kafka_ts", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": null}
  ]
}"""

CLEAN_NEWS_AVRO = """{
  "type": "record", "name": "CleanNews", "namespace": "quotesense",
  "fields": [
    {"name": "key", "type": ["null", "string"], "default": null},
    {"name": "news_id", "type": "long"},
    {"name": "ticker", "type": ["null", "string"], "default": null},
    {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    {"name": "category", "type": ["null", "string"], "default": null},
    {"name": "text", "type": "string"},
    {"name": "score", "type": ["null", {"type": "bytes", "logicalType": "decimal", "precision": 5, "scale": 4}], "default": null},
    {"name": "kafka_partition", "type": "int"},
    {"name": "kafka_offset", "type": "long"},
    {"name": "kafka_ts", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": null}
  ]
}"""
