"""Sources and sinks: explicit-schema loads, ad hoc SQL, history pruning, topics."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quotesense import schemas
from quotesense.operators.validation import decode_messages, repackage_avro
from quotesense.sources.history import read_history, with_event_date, write_history
from quotesense.sources.tables import Feeds, ingest_batch, run_sql
from quotesense.sources.topics import publish_topic, read_file_topic, read_topic


def test_run_sql_binds_parameters(spark, sf001):
    df = run_sql(spark, sf001, "SELECT count(*) AS n FROM companies WHERE shares > :floor", {"floor": 0})
    assert df.first().n == Feeds(spark, sf001).companies.count()


def test_ingest_batch_formats_round_trip(spark, sf001):
    companies = Feeds(spark, sf001).companies
    root = tempfile.mkdtemp(prefix="quotesense-ingest-")
    companies.write.option("header", "true").csv(f"{root}/csv")
    companies.write.json(f"{root}/json")
    companies.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{root}/avro")
    for fmt in ("csv", "json", "avro"):
        back = ingest_batch(spark, f"{root}/{fmt}", fmt, schemas.COMPANIES)
        assert back.schema == schemas.COMPANIES
        assert back.exceptAll(companies).count() == 0 and companies.exceptAll(back).count() == 0


def test_history_round_trip_prunes_dates(spark, sf001):
    ticks = Feeds(spark, sf001).quote_ticks
    path = tempfile.mkdtemp(prefix="quotesense-history-") + "/quotes"
    write_history(with_event_date(ticks, "trade_date"), path, "trade_date", mode="overwrite")
    schema = ticks.schema.add("trade_date", "date")
    start, end = dt.datetime(2025, 3, 4, 12), dt.datetime(2025, 3, 6)
    back = read_history(spark, path, schema, "trade_date", start, end)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    want = ticks.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    assert back.drop("trade_date").exceptAll(want).count() == 0 and want.exceptAll(back.drop("trade_date")).count() == 0


def test_publish_topic_round_trip(spark, sf001):
    out = {"path": tempfile.mkdtemp(prefix="quotesense-topic-")}
    raw = read_topic(spark, "mkt.quotes.raw", {"path": sf001, "glob": "feed_messages*.parquet"})
    clean = repackage_avro(decode_messages(raw, "quotes").filter(F.col("reason").isNull()), "quotes")
    cols = [c for c in clean.columns if c != "key"]
    query = publish_topic(clean, "mkt.quotes.clean", out, tempfile.mkdtemp(prefix="quotesense-ck-"),
                          "key", cols, schemas.CLEAN_QUOTE_AVRO, trigger={"availableNow": True})
    query.awaitTermination()
    back = read_file_topic(spark, "mkt.quotes.clean", out)
    assert back.count() == back.select("kafka_partition", "kafka_offset").distinct().count() > 0
    assert back.filter(F.col("key") != F.col("ticker")).count() == 0


def test_upserts_keep_the_latest_version_of_a_batch(spark):
    from quotesense.sources.serving import one_row_per_key
    rows = spark.createDataFrame([(1, 2, "new"), (1, 1, "old"), (2, 1, None)], "news_id int, version int, text string")
    assert sorted(map(tuple, one_row_per_key(rows, ["news_id"], "version").collect())) == [(1, 2, "new"), (2, 1, None)]
    assert one_row_per_key(rows, ["news_id"], "version").columns == rows.columns


def test_kafka_records_are_json_only_when_asked_for(spark):
    from pyspark.errors import AnalysisException

    from quotesense.sources.topics import kafka_records
    rows = spark.createDataFrame([("A", 1)], "key string, n int")
    assert kafka_records(rows, "key", ["n"]).first().value == '{"n":1}'
    schema = '{"type": "record", "name": "r", "fields": [{"name": "n", "type": ["int", "null"]}]}'
    try:
        value = kafka_records(rows, "key", ["n"], schema).first().value
    except AnalysisException as err:  # without the Avro package
        assert "spark-avro" in str(err)
    else:
        assert value != b'{"n":1}'
