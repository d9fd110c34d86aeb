"""Decoding and validation of raw feed messages.

A message's ``value`` is UTF-8 JSON.  It is parsed once into a VARIANT, which
keeps each field's JSON type, so "price is a number or a numeric string" and
"score must be a JSON number" are checked on the JSON types themselves.
Rules run in a fixed order and the first failure is the reject reason; an
accepted message has reason NULL.  Everything is a stateless projection, so
the same code serves batch loads and streams and keeps the ETL shuffle-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesense.functions.timeparse import epoch_time, parse_event_time

QUOTE_TOPIC = "mkt.quotes.raw"
NEWS_TOPIC = "mkt.news.raw"

QUOTE_REASONS = ["malformed", "bad_id", "bad_ticker", "bad_ts", "bad_price"]
NEWS_REASONS = ["malformed", "bad_id", "bad_ts", "bad_text", "bad_score"]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_WS_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _doc() -> Column:
    return F.col("_doc")


def _field_type(name: str) -> Column:
    """JSON type of a field: NULL when missing, 'VOID' for a JSON null."""
    return F.expr(f"schema_of_variant(variant_get(_doc, '$.{name}', 'variant'))")


def _get(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(_doc, '$.{name}', '{sql_type}')")


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def strip(c: Column) -> Column:
    """Trim every kind of white space, including no-break spaces."""
    return F.regexp_replace(c, _WS_EDGES, "")


def _parsed(messages: DataFrame) -> DataFrame:
    payload = F.expr("try_validate_utf8(value)")
    return (messages
            .withColumn("payload", payload)
            .withColumn("_doc", F.expr("try_parse_json(payload)")))


def _malformed() -> Column:
    return _doc().isNull() | ~F.coalesce(F.expr("schema_of_variant(_doc)").startswith("OBJECT"), F.lit(False))


def _valid_id(name: str) -> Column:
    return _field_type(name).isin(*_INTEGER_TYPES) & (_get(name, "bigint") > 0)


def _event_time() -> Column:
    t = _field_type("ts")
    return (F.when(t == "STRING", parse_event_time(_get("ts", "string")))
            .when(t.isin(*_INTEGER_TYPES), epoch_time(_get("ts", "bigint"))))


def _first_failure(checks) -> Column:
    """First failing rule of (reason, failed) pairs, NULL when all pass."""
    expr = None
    for reason, failed in checks:
        failed = F.coalesce(failed, F.lit(True))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def validate_quotes(messages: DataFrame) -> DataFrame:
    """Decode quote messages: typed columns plus ``reason`` (NULL when accepted).

    Rules, in order: malformed (not UTF-8 JSON object), bad_id (quote_id not
    an integer above 0), bad_ticker (missing or blank), bad_ts (not ISO 8601,
    dd/MM/yyyy HH:mm:ss or epoch milliseconds, or an impossible date),
    bad_price (not a finite number or numeric string above 0).
    """
    df = _parsed(messages)
    pt = _field_type("price")
    price = (F.when(_is_number(pt), _get("price", "decimal(18,4)"))
             .when(pt == "STRING", F.expr("try_cast(trim(try_variant_get(_doc, '$.price', 'string')) AS decimal(18,4))")))
    # The sign is that of the price as sent: a tiny one may round to 0.
    sent = (F.when(_is_number(pt), _get("price", "double"))
            .when(pt == "STRING", F.expr("try_cast(trim(try_variant_get(_doc, '$.price', 'string')) AS double)")))
    ticker = F.upper(strip(_get("ticker", "string")))
    df = df.select("*",
                   _get("quote_id", "bigint").alias("quote_id"),
                   ticker.alias("ticker"),
                   _event_time().alias("ts"),
                   price.alias("price"),
                   (sent > 0).alias("_price_ok"))
    reason = _first_failure([
        ("malformed", _malformed()),
        ("bad_id", ~_valid_id("quote_id")),
        ("bad_ticker", F.col("ticker").isNull() | (F.col("ticker") == "")),
        ("bad_ts", F.col("ts").isNull()),
        ("bad_price", F.col("price").isNull() | ~F.col("_price_ok")),
    ])
    return df.withColumn("reason", reason).drop("_doc", "_price_ok")


def validate_news(messages: DataFrame) -> DataFrame:
    """Decode news messages: typed columns plus ``reason`` (NULL when accepted).

    Rules, in order: malformed, bad_id (news_id), bad_ts, bad_text (missing or
    blank), bad_score (present, not NULL and not a JSON number in [-1, 1]).
    A missing, NULL or blank ticker means market-wide news.
    """
    df = _parsed(messages)
    st = _field_type("score")
    score_num = _get("score", "double")
    score_ok = st.isNull() | (st == "VOID") | (_is_number(st) & score_num.between(-1.0, 1.0))
    ticker = F.upper(strip(_get("ticker", "string")))
    text = _get("text", "string")
    df = df.select("*",
                   _get("news_id", "bigint").alias("news_id"),
                   F.when(ticker != "", ticker).alias("ticker"),
                   _event_time().alias("ts"),
                   F.lower(strip(_get("category", "string"))).alias("category"),
                   text.alias("text"),
                   F.when(_is_number(st), _get("score", "decimal(5,4)")).alias("score"),
                   score_ok.alias("_score_ok"))
    reason = _first_failure([
        ("malformed", _malformed()),
        ("bad_id", ~_valid_id("news_id")),
        ("bad_ts", F.col("ts").isNull()),
        ("bad_text", F.col("text").isNull() | (strip(F.col("text")) == "")),
        ("bad_score", ~F.col("_score_ok")),
    ])
    return df.withColumn("reason", reason).drop("_doc", "_score_ok")


def outcomes(messages: DataFrame) -> DataFrame:
    """Every message with ``outcome``: 'ok' or its topic's first failing rule."""
    q = validate_quotes(messages.filter(F.col("topic") == QUOTE_TOPIC)).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason")
    n = validate_news(messages.filter(F.col("topic") == NEWS_TOPIC)).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason")
    other = messages.filter(~F.col("topic").isin(QUOTE_TOPIC, NEWS_TOPIC)).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", F.lit("unknown_topic").alias("reason"))
    return q.unionByName(n).unionByName(other).withColumn("outcome", F.coalesce("reason", F.lit("ok")))


QUOTE_CLEAN_COLUMNS = ["quote_id", "ticker", "ts", "price"]
NEWS_CLEAN_COLUMNS = ["news_id", "ticker", "ts", "category", "text", "score"]
QUARANTINE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "key", "value", "reason"]


def first_delivery(accepted: DataFrame, key: str, columns) -> DataFrame:
    """One accepted record per id: earliest kafka_ts, then lowest partition, then offset."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    rec = F.struct(*[c for c in columns if c != key], F.col("kafka_ts").alias("received_at"))
    return (accepted.groupBy(key).agg(F.min_by(rec, order).alias("r"))
            .select(key, "r.*"))


def decode_messages(messages: DataFrame, kind: str) -> DataFrame:
    """Decode raw messages of one feed (``quotes`` or ``news``) into typed
    columns with ``reason`` (NULL when the message passes every rule)."""
    if kind == "quotes":
        return validate_quotes(messages)
    if kind == "news":
        return validate_news(messages)
    raise ValueError(f"unknown feed {kind!r}")


def repackage_avro(records: DataFrame, kind: str) -> DataFrame:
    """Clean records in the field order and types of the feed's Avro schema
    (``quotesense.schemas.CLEAN_QUOTE_AVRO`` / ``CLEAN_NEWS_AVRO``)."""
    from quotesense import schemas
    schema = schemas.CLEAN_QUOTE if kind == "quotes" else schemas.CLEAN_NEWS
    return records.select(F.col("ticker").alias("key"),
                          *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                          F.col("kafka_partition").cast("int"), F.col("kafka_offset").cast("long"), "kafka_ts")
