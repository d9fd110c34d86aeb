"""Importance resampling: draw documents so that the sample resembles a target corpus.

Every run of one or two words is a feature and falls into one of a fixed number of
buckets.  A bucket's gain says how much more of it the target holds than the documents
do.  A document's weight is the mean gain of its features; Gumbel noise, fixed by the id, turns
the highest weights into a random draw without replacement.

Inside a task, the features of a block of text are interned in an open-addressed table, so
that bucket and count are worked out once for each different feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotesense.llm.arrays import text_chunks
from quotesense.llm.common import read_corpus, saved

BUCKETS = 10_000
LONGEST = 2
BLOCK_WORDS = 1 << 17
#: Digits and letters, A-Z as a-z, and all bytes of characters beyond ASCII; the rest parts words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))

# The five primes of xxHash64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

LONG = 64
#: What each byte does to a CRC-32.
CRC_STEPS = np.array([crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Spans:
    """Byte spans of one buffer, with their hashes and a test whether two hold the same bytes."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, ends - starts
        padded = data + bytes(8)
        # The eight bytes from every place on, as one number.
        self.lanes = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)))

    def hashes(self) -> np.ndarray:
        """xxHash64 of every span."""
        size = self.sizes.astype(np.uint64)
        found = size + P5
        for at in (0, 8, 16):
            i = np.flatnonzero(self.sizes >= at + 8)
            lane = _turned(self.lanes[self.starts[i] + at] * P2, 31) * P1
            found[i] = _turned(found[i] ^ lane, 27) * P1 + P4
        place = self.starts + (self.sizes & ~7)
        i = np.flatnonzero(self.sizes & 4)
        found[i] = _turned(found[i] ^ ((self.lanes[place[i]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        place[i] += 4
        for at in range(3):
            i = np.flatnonzero((self.sizes & 3) > at)
            found[i] = _turned(found[i] ^ ((self.lanes[place[i] + at] & np.uint64(255)) * P5), 11) * P1
        found = (found ^ (found >> np.uint64(33))) * P2
        found = (found ^ (found >> np.uint64(29))) * P3
        found ^= found >> np.uint64(32)
        for i in np.flatnonzero(self.sizes >= 32):
            found[i] = xxh64_intdigest(self[i])
        return found

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.sizes[i]]

    def checksums(self, numbers: np.ndarray) -> np.ndarray:
        """CRC-32 of the spans with these numbers."""
        numbers = numbers[np.argsort(-self.sizes[numbers], kind="stable")]
        starts, sizes, codes = self.starts[numbers], self.sizes[numbers], np.frombuffer(self.data, np.uint8)
        found = np.full(len(numbers), 0xFFFFFFFF, np.uint32)
        for at in range(min(LONG, sizes.max(initial=0))):
            n = np.searchsorted(-sizes, -at)  # the longest come first, so the rest has ended
            found[:n] = CRC_STEPS[(found[:n] ^ codes[starts[:n] + at]) & 255] ^ (found[:n] >> 8)
        found = ~found
        for i in range(np.searchsorted(-sizes, -LONG)):
            found[i] = crc32(self[numbers[i]])
        result = np.zeros(len(self.sizes), np.uint32)
        result[numbers] = found
        return result

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether span ``a[i]`` has the bytes of span ``b[i]``, for every i."""
        found = self.sizes[a] == self.sizes[b]
        for at in (0, 8, 16, 24):
            i = np.flatnonzero(found & (self.sizes[a] > at))
            differ = self.lanes[self.starts[a[i]] + at] ^ self.lanes[self.starts[b[i]] + at]
            unused = 64 - 8 * np.minimum(self.sizes[a[i]] - at, 8)
            found[i] = differ << unused.astype(np.uint64) == 0
        for i in np.flatnonzero(found & (self.sizes[a] > 32)):
            found[i] = self[a[i]] == self[b[i]]
        return found


def intern(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Give equal spans one slot of an open-addressed table.

    Returns the slot of every span, and for every slot the span that it holds, -1 if none.
    All spans probe at once: equal ones meet in the same slots, and one of them takes the first free one.
    """
    keys = spans.hashes()
    size = 1 << (2 * len(keys) + 1).bit_length()
    holder = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = slots[waiting]
        free = holder[at] < 0
        holder[at[free]] = waiting[free]
        held = holder[at]
        fits = keys[held] == keys[waiting]
        fits[fits] = spans.same(held[fits], waiting[fits])
        waiting = waiting[~fits]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return slots, holder


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The features of some texts, block by block.

    Each block has the text number of every word and of every feature, the slot of every
    feature in the block's table, and the bucket of every slot.
    """
    data = b"\n".join(b" ".join(t.translate(WORD_BYTES).split()) for t in texts)
    codes = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(codes <= 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(codes)]])
    owner = np.concatenate([[0], (codes[gaps] == 10).cumsum()])
    starts, ends, owner = (x[starts < ends] for x in (starts, ends, owner))
    for first in range(0, len(starts), BLOCK_WORDS):
        block = np.arange(first, min(first + BLOCK_WORDS, len(starts)))
        runs = [(block, block)]
        for more in range(1, LONGEST):
            begin = block[block + more < len(starts)]
            begin = begin[owner[begin] == owner[begin + more]]
            runs.append((begin, begin + more))
        begin, end = (np.concatenate(r) for r in zip(*runs))
        low = starts[first]
        spans = Spans(data[low:ends[end].max()], starts[begin] - low, ends[end] - low)
        slots, holder = intern(spans)
        buckets = np.zeros(len(holder), np.int64)
        used = np.flatnonzero(holder >= 0)
        buckets[used] = spans.checksums(holder[used])[holder[used]] % BUCKETS
        yield owner[block], owner[begin], slots, buckets


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                for *_, slots, buckets in features(texts):
                    counts = np.bincount(slots, minlength=len(buckets))
                    total += np.bincount(buckets, counts, BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    held, wanted = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * held / ((s + 1.0) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist())])


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """Weigh every document by how much its features are those of ``target``.

    Both tables have a ``text``.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_features``, ``weight`` (0 without features) and ``score``, the weight with noise that
    depends on ``seed`` and ``doc_id`` only.  Null and empty texts have no features.
    Other columns are ignored, whatever their names.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_chunks(batch.column("text")):
                total = np.zeros((3, len(texts)))
                for word_owner, owner, slots, buckets in features(texts):
                    total += [np.bincount(word_owner, minlength=len(texts)), np.bincount(owner, minlength=len(texts)),
                              np.bincount(owner, gains[buckets][slots], len(texts))]
                rows.append(total.astype(np.int64))
            words, n, total = np.concatenate([np.zeros((3, 0), np.int64), *rows], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (
                words, n, total // np.maximum(n, 1)))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def ranked_draw(scores: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """Add ``rank`` to the drawn rows: the given share, rounded down, of those with enough words.

    The highest scores are drawn, ties by the smaller ``doc_id``.  Noise spreads the scores
    over thousands of values, so rows are ranked within each value and the values are put in order
    by their counts: no task sorts all rows.
    """
    scores = saved(scores, "importance")
    able = scores.filter(F.col("n_words") >= least_words)
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # One row for each different score, and scores are whole numbers of a limited range.
    values = able.groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(whole) * percent / 100).alias("wanted"))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    places = able.withColumn("within", within).join(values, "score") \
        .withColumn("place", F.col("before") + F.col("within"))
    drawn = F.when(F.col("place") <= F.col("wanted"), F.col("place"))
    return places.select(*scores.columns, drawn.alias("rank")).unionByName(
        scores.filter(~(F.coalesce("n_words", F.lit(0)) >= least_words)).withColumn("rank", F.lit(None).cast("long")))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The drawn documents, with all their columns.  Rows that share a drawn ``doc_id`` all stay; those without one go."""
    drawn = ranked_draw(importance_scores(docs, target, seed), percent).filter("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the stored documents so that they resemble the benchmark texts."""
    scores = importance_scores(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return ranked_draw(scores).select("doc_id", "n_features", "weight", "score", "rank")
