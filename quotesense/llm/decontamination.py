"""Benchmark decontamination: find documents that contain passages of test items.

The windows of the benchmark become a hash set that is part of the plan, so every
task has it; each document looks its own windows up in it and compares the texts of
the hits.  No document is shuffled.  A benchmark with more windows than
``max_windows`` is joined by window hash instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.llm.common import ascii_lower, bound_once, free_name, read_corpus, saved

WINDOW = 10
MAX_WINDOWS = 50_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.filter(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATORS, -1), lambda w: w != "")


def _windows(tokens: Column, length: int) -> Column:
    """(at, length, key) of the windows of ``length`` words."""

    def of(hashes: Column) -> Column:
        at = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length)) \
            .otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(
            i.alias("at"), F.lit(length).alias("length"),
            F.xxhash64(*(F.get(hashes, i + k) for k in range(length))).alias("key")))

    return bound_once(F.transform(tokens, lambda w: F.xxhash64(w)), of)


def _known_windows(tokens: str, length: int, keys: list[int]) -> Column:
    """(at, length) of the windows of ``length`` words in column ``tokens`` whose hash is one of ``keys``.

    Written as SQL text: a long list of keys is parsed in one go, where a Column for each would take seconds.
    """
    key = ", ".join(f"get(hashes, i + {k})" for k in range(length))
    at = f"IF(size(hashes) >= {length}, sequence(0, size(hashes) - {length}), CAST(array() AS array<int>))"
    found = f"filter({at}, i -> xxhash64({key}) IN ({', '.join(f'{k}L' for k in keys)}))"
    return F.expr(f"transform(array(transform(`{tokens}`, w -> xxhash64(w))), hashes -> "
                  f"transform({found}, i -> named_struct('at', i, 'length', {length})))[0]")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, length, key, passage); an item with fewer words than ``window`` is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    at = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    parts = items.select("item_id", length.alias("length"), "words", at.alias("at")) \
        .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("part"))
    key = F.lit(None).cast("long")
    for n in range(1, window + 1):
        key = F.when(F.col("length") == n,
                     F.xxhash64(*(F.xxhash64(F.get("part", F.lit(k))) for k in range(n)))).otherwise(key)
    return parts.select("item_id", "length", key.alias("key"), F.array_join("part", " ").alias("passage")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add ``n_words`` and ``passages``: array of (at, length, passage), the benchmark windows in each text.

    A null or empty text, or an empty benchmark, gives no passages.  All rows and
    other columns stay; existing columns of these two names are replaced.
    """
    known = benchmark_windows(benchmark, window).select("length", "key", "passage").distinct()
    rows = known.limit(max_windows + 1).collect()
    lengths = sorted({r.length for r in rows})
    kept = [c for c in docs.columns if c not in ("n_words", "passages")]
    tokenized = free_name(docs, "words")
    tokens = docs.select(*kept, words(F.col("text")).alias(tokenized))

    def passages(hits: Column) -> Column:
        return F.transform(hits, lambda h: F.struct(
            h["at"].alias("at"), h["length"].alias("length"),
            F.array_join(F.slice(tokenized, h["at"] + 1, h["length"]), " ").alias("passage")))

    empty = F.array().cast("array<struct<at:int,length:int,passage:string>>")
    n_words = F.size(tokenized).cast("long").alias("n_words")
    if len(rows) <= max_windows:
        found = free_name(docs, "found")
        hits = [passages(_known_windows(tokenized, n, [r.key for r in rows if r.length == n])) for n in lengths]
        # Words hold no quotes or backslashes, so passages can stand in SQL text.
        texts = ", ".join(f"'{r.passage}'" for r in rows)
        exact = F.expr(f"filter(`{found}`, p -> p.passage IN ({texts}))") if rows else empty
        return tokens.select(*kept, n_words, F.concat(empty, *hits).alias(found)) \
            .select(*kept, "n_words", exact.alias("passages"))

    lengths = [r.length for r in known.select("length").distinct().collect()]
    # Written once, so that both reads give a row the same number.
    number = free_name(docs, "row")
    tokens = saved(tokens.withColumn(number, F.monotonically_increasing_id()), "contamination")
    every = F.concat(*(_windows(F.col(tokenized), n) for n in lengths))
    hits = tokens.select(F.col(number).alias("row"), F.explode(passages(every)).alias("p")).join(
        known.select(F.col("passage").alias("_passage")).distinct(), F.col("p.passage") == F.col("_passage"), "left_semi")
    by_row = hits.groupBy(F.col("row").alias(number)).agg(F.array_sort(F.collect_list("p")).alias("passages"))
    return tokens.select(*kept, tokenized, number).join(by_row, number, "left") \
        .select(*kept, n_words, F.coalesce("passages", empty).alias("passages"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      max_windows: int = MAX_WINDOWS) -> DataFrame:
    """The documents without any benchmark window; their columns stay as they are."""
    found = find_passages(docs.select("text", F.struct(*docs.columns).alias("kept")), benchmark, window, max_windows)
    return found.filter(F.size("passages") == 0).select("kept.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from.

    Repeated rows are reported each.  Items without an id mark words but are not counted or listed.
    """
    found = find_passages(docs.select("doc_id", "text"), benchmark, window, max_windows)
    found = found.withColumn("row", F.monotonically_increasing_id()) \
        .select("row", "doc_id", "n_words", F.explode_outer("passages").alias("p"))
    items = benchmark_windows(benchmark, window).groupBy(F.col("passage").alias("known")) \
        .agg(F.collect_set("item_id").alias("items"))
    small = benchmark_windows(benchmark, window).limit(max_windows + 1).count() <= max_windows
    # Rows without a passage get keys of their own, so that they spread over all tasks.
    passage = F.coalesce(F.col("p.passage"), F.concat(F.lit("\n"), F.col("row").cast("string")))
    hits = found.withColumn("passage", passage).join(
        F.broadcast(items) if small else items, F.col("passage") == F.col("known"), "left")
    by_row = hits.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.struct("p.at", "p.length")).alias("at"), F.flatten(F.collect_set("items")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        F.filter("at", lambda a: a["at"].isNotNull()),
        lambda a: F.sequence(a["at"], a["at"] + a["length"] - 1))))
    ids = F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return by_row.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), ids.alias("item_ids"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it contains."""
    report = contamination_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
