"""Phrase mining: runs of words that occur together far more often than their parts do apart.

1. Every word opens one window of the longest phrase length; windows that a piece of text
   ends early are padded.  Only these windows are counted.  A ROLLUP sums the counts over ever
   shorter beginnings, which gives the frequency of every phrase of every length.
2. Before that, a sieve finds which runs of words are frequent at all.  It counts hashes, of pairs first, then of
   longer runs whose parts passed.  A window is cut, and padded, where it stops being frequent, so few
   different windows are shuffled, whatever the size of the corpus.
3. Each phrase is scored at the cut where its parts explain it best, and dropped if a longer
   phrase accounts for most of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotesense.llm.arrays import hash_filter, passes
from quotesense.llm.common import read_corpus, saved

LONGEST = 4
UNKNOWN = "und"
BREAK = b"."
#: A-Z become a-z, every mark or line end that parts phrases becomes ``BREAK``.
PHRASE_BYTES = bytes(c + 32 if 65 <= c <= 90 else BREAK[0] if chr(c) in ".,;:!?" or 10 <= c <= 13 else c
                     for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The sieve counts by so much of a hash: fewer bytes to shuffle, and few collisions below 10^11 different runs.
#: A collision can only let a rare run pass.
COUNTED_BITS = np.uint64((1 << 40) - 1)
#: The first 12 of these bits name the part of the runs that are added up together.
PART_SHIFT = np.uint64(28)
#: A task adds up so many occurrences at once before it sends them on.
HELD_RUNS = 1 << 22
SALTS = 64


#: Words are worked on in blocks of about so many bytes, to spare a task's memory.
BLOCK_BYTES = 1 << 19


def blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The different words of some texts, and the word number at every place.

    Number 0 is a break.  It stands between pieces, and ends every block.
    """
    data = b" . ".join(t.translate(PHRASE_BYTES) for t in texts) + b" . "
    start = 0
    while start < len(data):
        end = data.find(BREAK, start + BLOCK_BYTES) + 1 or len(data)
        coded = pa.array([BREAK, *data[start:end].replace(BREAK, b" . ").split()], pa.binary()).dictionary_encode()
        if len(coded) > 1:
            yield coded.dictionary.to_pylist(), coded.indices.to_numpy()[1:].astype(np.int64)
        start = end


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch in chunks of one language each."""
    held: dict[str, tuple[list[bytes], list[int]]] = {}
    for lang, text in zip(batch.column("lang"), batch.column("text")):
        chunk, sizes = held.setdefault(lang.as_py(), ([], []))
        chunk.append(text.as_py() or b"")
        sizes.append(len(chunk[-1]))
        if len(sizes) == 1000 or sum(sizes) > BLOCK_BYTES:
            yield lang.as_py(), chunk
            del held[lang.as_py()]
    for lang, (chunk, _) in held.items():
        yield lang, chunk


def may_be_frequent(hashes: np.ndarray, sieve: np.ndarray | None) -> np.ndarray:
    """Which runs passed the sieve; all but 0 before there is one."""
    return hashes > 0 if sieve is None else (hashes > 0) & passes(hashes, sieve)


def run_hashes(lang: str, words: list[bytes], places: np.ndarray, sieve: np.ndarray | None, size: int) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``size`` words from every place on.

    It is 0 for a run across a break, and for one whose beginning or end did not pass the sieve.
    """
    of_word = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) + np.uint64(xxh64_intdigest(lang))
    of_word[0] = 0
    each = of_word[places]
    runs = [each]
    for more in range(1, size):
        fits = may_be_frequent(runs[-1], sieve)
        fits[:-1] &= fits[1:]
        fits[-1] = False
        mixed = runs[-1] * MIX + np.append(each[more:], np.zeros(more, np.uint64))[:len(each)]
        runs.append(np.where(fits, mixed ^ (mixed >> np.uint64(32)), np.uint64(0)))
    return runs


def packed_runs(runs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Ascending runs and their counts in a few bytes each: one row (``part``, ``runs``) for each part.

    A part holds the gaps between its runs and the counts.  Their lowest bytes come first, then the next ones and so
    on, so that the high bytes, nearly all 0, compress to nothing.
    """
    parts, first = np.unique(runs >> PART_SHIFT, return_index=True)
    gaps = np.diff(runs, prepend=runs[:1])
    gaps[first] = runs[first] & np.uint64((1 << int(PART_SHIFT)) - 1)
    planes = np.stack([gaps.astype("<u4"), counts.astype("<u4")]).view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).reshape(8, -1)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), pa.array([x.tobytes() for x in np.split(planes, first[1:], axis=1)], pa.binary())],
        ["part", "runs"])


def unpacked_runs(part: int, packed: bytes) -> np.ndarray:
    """The runs of a part and their counts, as two rows."""
    planes = np.frombuffer(packed, np.uint8).reshape(2, 4, -1).transpose(0, 2, 1)
    gaps, counts = np.ascontiguousarray(planes).view("<u4")[..., 0].astype(np.int64)
    return np.stack([gaps.cumsum() + (part << int(PART_SHIFT)), counts])


def frequent_runs(texts: DataFrame, least: int, size: int, sieve: np.ndarray | None) -> np.ndarray:
    """A filter of the runs of ``size`` words with ``least`` occurrences or more; the first one holds single words too.

    In a corpus with more of them than the filter has bits, rare runs pass too: more
    windows are shuffled then, and results stay the same.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for lang, chunk in _by_language(batch):
                for words, places in blocks(chunk):
                    found = run_hashes(lang, words, places, sieve, size)
                    for runs in [found[0], found[-1]] if sieve is None else found[-1:]:
                        waiting.append(runs[runs > 0] & COUNTED_BITS)
                        held += len(waiting[-1])
                    if held > HELD_RUNS:
                        yield packed_runs(*np.unique(np.concatenate(waiting), return_counts=True))
                        waiting, held = [], 0
        if held:
            yield packed_runs(*np.unique(np.concatenate(waiting), return_counts=True))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("runs")))
        for part, group in groupby(rows, key=lambda row: row[0]):
            runs, counts = np.concatenate([unpacked_runs(part, packed.as_py()) for _, packed in group], axis=1)
            runs, at = np.unique(runs, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs[np.bincount(at, counts) >= least])], ["hash"])

    counted = texts.mapInArrow(count, "part int, runs binary").repartition("part").sortWithinPartitions("part")
    return hash_filter(counted.mapInArrow(add, "hash long"))


def window_counts(texts: DataFrame, sieve: np.ndarray) -> DataFrame:
    """Occurrences of every ``window`` per ``lang``: four words joined by spaces.

    An empty word is padding, also in place of a rare one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, chunk in _by_language(batch):
                for words, places in blocks(chunk):
                    # Each column leads the one before by a word, and is padded once the window is too rare.
                    columns = [np.where(may_be_frequent(runs, sieve), np.append(places[k:], np.zeros(k, np.int64))[:len(places)], 0)
                               for k, runs in enumerate(run_hashes(lang, words, places, sieve, LONGEST))]
                    table = np.stack(columns)[:, places > 0]
                    table = table[:, np.lexsort(table)]
                    new = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))[:table.shape[1]])
                    n = np.diff(np.append(new, table.shape[1]))
                    known = pa.array([b"", *words[1:]], pa.binary())
                    window = pc.binary_join_element_wise(*(known.take(pa.array(c[new])) for c in table), b" ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), window, pa.array(n)], ["lang", "window", "n"])

    return texts.mapInArrow(count, "lang string, window binary, n long")


def phrase_frequencies(docs: DataFrame, least: int) -> DataFrame:
    """Per ``lang``: every phrase of one to four words with ``least`` occurrences or more.

    Returns ``lang``, ``phrase``, ``size`` and ``f``.  The row of size 0 counts all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary"))
    sieve = None
    for length in range(2, LONGEST + 1):
        found = frequent_runs(texts, least, length, sieve)
        sieve = found if sieve is None else sieve | found
    names = [f"w{k + 1}" for k in range(LONGEST)]
    # Summed up once before the roll-up, which takes every row to all its levels.
    windows = window_counts(texts, sieve).groupBy("lang", "window").agg(F.sum("n").alias("n"))
    word = F.split(F.col("window").cast("string"), " ")
    windows = windows.select("lang", *(word[k].alias(c) for k, c in enumerate(names)), "n")
    rolled = windows.rollup("lang", *names).agg(
        F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # The levels leave out no word, the last one, the last two and so on: 0, 1, 3, 7, 15.
    size = LONGEST - F.bit_count("left_out")
    words = F.array(*names)
    phrase = F.array_join(F.slice(words, F.lit(1), F.greatest(size, F.lit(0))), " ")
    last = F.when(size > 0, F.try_element_at(words, F.greatest(size, F.lit(1))))
    return rolled.filter(size >= 0).filter((size == 0) | ((last != "") & (F.col("f") >= least))) \
        .select("lang", phrase.alias("phrase"), size.cast("int").alias("size"), "f")


def mined_phrases(docs: DataFrame, least: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs; A-Z count as a-z.
    A phrase needs ``least`` occurrences.  Its score is two million times its occurrences over those
    of its two parts together, at the cut where this is lowest.  A phrase inside a longer one that has
    ``absorbed_percent`` of its occurrences or more is dropped.

    Returns ``lang`` (``und`` if null), ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those
    of its parts), ``n`` (all words of the language) and ``score``.  Null and empty texts hold no
    phrases.  Rows count each time they occur, whatever their ids; other columns are ignored.
    """
    found = saved(phrase_frequencies(docs, least), "phrases")
    wide = "decimal(38,0)"
    phrases = found.filter("size >= 2").withColumnRenamed("f", "a")
    part = found.filter("size >= 1").select("lang", "phrase", "f")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"begin": F.expr("substring_index(phrase, ' ', k)"),
                             "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part.toDF("lang", "begin", "l"), ["lang", "begin"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr(f"(CAST(a AS {wide}) * 2000000) div (CAST(l AS {wide}) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.any_value("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    words = F.split("phrase", " ")
    inner = phrases.filter("size >= 3").select("lang", F.col("a").alias("longer"), "size", words.alias("words")) \
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))) \
        .select("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "longer")
    holders = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.expr(f"CAST(longer AS {wide}) * 100 >= CAST(a AS {wide}) * {int(absorbed_percent)}")
    kept = best.join(holders, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False))) \
        .select("lang", "phrase", "a", "cut.*")

    # The best of every share of a language come first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    first = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))) \
        .filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .filter(F.col("rank") <= top)
    return ranked.join(found.filter("size = 0").select("lang", F.col("f").alias("n")), "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the stored documents."""
    return mined_phrases(read_corpus(spark, data_dir, "documents"))
