"""WARC archives with revisit records for repeated payloads.

Pages are matched by payload digest.  The first page with a payload is written as
a response; later ones are written as revisits, which carry fresh headers, refer to
that response and leave the payload out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.llm.common import read_corpus, saved
from quotesense.session import work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.string())])
FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the payload in base 32, as WARC headers write it."""
    digits = F.sha1(payload)
    # Five hex digits are four digits of base 32; conv writes those as 0-9, A-V.
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields without a value are left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest ``page_id`` is the response and the others refer to it.  Rows that
    repeat its id are responses too, as are all smaller payloads.  A null ``html``
    is an empty payload; a null ``url`` has no target field, and white space
    in a url is dropped.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    read = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        payload_digest(payload).alias("digest"), F.octet_length(payload).alias("size"))
    # Written first, so that its real size decides how it is joined: payloads move only if it is large.
    first = saved(read.filter(F.col("size") >= least_bytes).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                  .filter("copies > 1").select(F.col("digest").alias("of"), "first"), "repeated-payloads")
    joined = read.join(first, F.col("digest") == F.col("of"), "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("page_id")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size"))), F.lit("\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))

    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("first")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body)))
    # Records are text, and each ends in two line breaks, so the text writer makes valid archives.
    joined.select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), body).alias("value")) \
        .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 20_000).text(path)


def _records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each record in one archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(headers["Content-Length"])
        yield headers, data[start:start + size]
        at = start + size + len(RECORD_END)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Read the records of every archive in ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits.
    ``payload`` is null unless asked for, and for revisits: see ``resolve_revisits``.
    """

    def page(record_id: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
        return int(found[1]) if found else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in _records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["WARC-Type"] == "response"
                    rows.append({
                        "page_id": page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                        "record_type": headers["WARC-Type"], "refers_to": page(headers.get("WARC-Refers-To")),
                        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload": payload.decode() if response and with_payload else None})
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisits, read with payloads, the payload of the response they refer to."""
    originals = records.filter("record_type = 'response'") \
        .select(F.col("page_id").alias("_of"), F.col("payload_digest").alias("_digest"), F.col("payload").alias("_payload")) \
        .dropDuplicates(["_of", "_digest"])
    joined = records.join(originals, (F.col("refers_to") == F.col("_of")) & (F.col("payload_digest") == F.col("_digest")),
                          "left")
    return joined.withColumn("payload", F.coalesce("payload", "_payload")).select(*records.columns)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, then list the records read back from the archives."""
    path = work_dir(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
