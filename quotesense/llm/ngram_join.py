"""Jaccard self-join of documents on word n-grams, by prefix trees.

1. Every text becomes a set of n-gram hashes, ordered from rare to frequent.  Frequencies
   come from counters over the whole corpus, of a fixed number.
2. Two sets that are alike enough share one of their first, rarest n-grams.  Documents
   that share one, and are of similar size, join the family of the smallest ``doc_id``
   among them.
3. A small profile of each set bounds how much two members can share.  Members that can be
   alike to no other leave the family, so that only texts with likely copies are shuffled.
4. Each family is stored as a prefix tree.  One walk over it counts overlaps for all
   members at once, shares the counts of common branches, and leaves a branch as soon as
   the n-grams that remain cannot make any pair alike.
5. Links become connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.llm.arrays import hash_filter, passes
from quotesense.llm.common import free_name, read_corpus, saved
from quotesense.llm.components import connected_components

COUNTERS = 1 << 20
COUNTER_PARTS = 64
BLOCK_NGRAMS = 1_500_000
STEP = 64
#: Profiles are compared pair by pair in families of up to so many members; larger ones go on whole.
PROFILED_MEMBERS = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class NgramHasher:
    """Distinct 64-bit hashes of a text's word n-grams, in ascending order.

    Words are split at ASCII white space and A-Z count as a-z.  A text with fewer words is
    one n-gram; one without words has none.
    """

    def __init__(self, n: int):
        self.n = n
        self.letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
        if not data:
            return np.empty(0, np.uint64)
        codes = np.frombuffer(data, np.uint8)
        if len(codes) > len(self.powers):
            size = max(len(codes), 2 * len(self.powers))
            self.powers = np.concatenate([[np.uint64(1)], np.full(size, BASE)]).cumprod(dtype=np.uint64)
            self.inverses = np.concatenate([[np.uint64(1)], np.full(size, INVERSE)]).cumprod(dtype=np.uint64)
        # A polynomial hash of every n-gram from running sums over the whole text.
        sums = np.concatenate([[np.uint64(0)], (self.letters[codes] * self.powers[:len(codes)]).cumsum(dtype=np.uint64)])
        gaps = np.flatnonzero(codes == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(codes)]])
        last = min(self.n, len(starts)) - 1
        starts, ends = starts[:len(starts) - last], ends[last:]
        mixed = (sums[ends] - sums[starts]) * self.inverses[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * BASE
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the n-grams of each of ``COUNTERS`` hash classes, over all rows."""
    width = COUNTERS // COUNTER_PARTS
    schema = pa.schema([("part", pa.int32()), ("counts", pa.binary())])

    def rows(total: np.ndarray, parts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(
            [t.tobytes() for t in total], pa.binary())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, total, waiting, size = NgramHasher(n), np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append(_counter(hashed(text.as_py())))
                size += len(waiting[-1])
                if size > COUNTERS:
                    total += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
        yield rows(total.reshape(COUNTER_PARTS, width), range(COUNTER_PARTS))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
        if totals:
            most = np.iinfo(np.int32).max
            yield rows([np.minimum(t, most).astype(np.int32) for t in totals.values()], list(totals))

    kinds = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, kinds).repartition("part").mapInArrow(add, kinds)
    frequencies = np.zeros((COUNTER_PARTS, width), np.int32)
    for row in summed.collect():  # a fixed number of counters, whatever the corpus
        frequencies[row.part] = np.frombuffer(row.counts, np.int32)
    return frequencies.reshape(-1)


def profile(grams: np.ndarray) -> bytes:
    """How many n-grams start with each value of their first bits, about four to a value, a byte each."""
    bits = max(3, len(grams).bit_length() - 2)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def possible_members(sizes: np.ndarray, profiles: list[bytes], least: Fraction) -> np.ndarray:
    """Which members of a family may be alike to another one, as far as their profiles tell.

    Two sets share at most the sum of the smaller counts.
    """
    width = min(map(len, profiles))
    counts = np.stack([np.frombuffer(p, np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for p in profiles])
    full = np.array([255 in p for p in profiles])  # such a count may be larger than it says
    possible = np.zeros(len(sizes), bool)
    for i in range(len(sizes) - 1):
        shared = np.minimum(counts[i], counts[i + 1:]).sum(axis=1)
        alike = shared * (least.numerator + least.denominator) >= least.numerator * (sizes[i] + sizes[i + 1:])
        alike |= full[i] | full[i + 1:]
        possible[i] |= alike.any()
        possible[i + 1:] |= alike
    return possible


def ngram_sets(docs: DataFrame, n: int, least: Fraction, frequencies: np.ndarray) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``rarest``, the first n-grams, and ``profile``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("rarest", pa.list_(pa.int64())), ("profile", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = NgramHasher(n)
        for batch in batches:
            sizes, keys, firsts, profiles = [], [], [], []
            for text in batch.column("text"):
                grams = hashed(text.as_py())
                size = len(grams)
                sizes.append(size)
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                prefix = size - -(-least.numerator * size // least.denominator) + 1 if size else 0
                order = np.lexsort((grams, frequencies[_counter(grams)]))
                firsts.append(grams[order[:prefix]].view(np.int64))
                profiles.append(profile(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(profiles, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, rarest array<long>, profile binary")


def tree_links(ids: list[int], sets: list[np.ndarray], least: Fraction) -> list[tuple[int, int]]:
    """Links that connect all alike members of one family, found in one walk over its prefix tree."""
    grams, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[at] > 1  # other n-grams add to no overlap
    place = np.empty(len(grams), np.int64)
    place[np.lexsort((grams, -count))] = np.arange(len(grams))  # frequent first, so that branches are shared
    at, owner = place[at[shared]], owner[shared]
    order = np.lexsort((at, owner))
    paths = np.split(at[order], np.searchsorted(owner[order], np.arange(1, len(sets))))
    # Sorted paths are the tree in depth-first order: each shares with the one before it what they start with.
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    rank = np.empty(len(sets), np.int64)
    rank[walk] = np.arange(len(sets))
    order = np.argsort(at, kind="stable")
    holders = np.split(rank[owner[order]], np.searchsorted(at[order], np.arange(1, (at.max() if len(at) else 0) + 1)))
    size = np.array([len(sets[i]) for i in walk])
    component = np.arange(len(sets))
    branch: list[tuple[int, np.ndarray]] = [(0, np.zeros(len(sets), np.int64))]
    links, before = [], np.empty(0, np.int64)
    for k, i in enumerate(walk):
        path = paths[i]
        both = min(len(path), len(before))
        differ = np.flatnonzero(path[:both] != before[:both])
        common = differ[0] if len(differ) else both
        while branch[-1][0] > common:
            branch.pop()
        before = path
        # |A & B| >= least * |A | B|, in whole numbers.
        total = size[k] + size[:k]
        needed = -(-least.numerator * total // (least.numerator + least.denominator))
        depth, overlap = branch[-1]
        while True:
            open_pairs = (component[:k] != component[k]) & (overlap[:k] + len(path) - depth >= needed)
            if depth == len(path) or not open_pairs.any():
                break
            step = path[depth:depth + STEP].tolist()
            overlap = overlap + np.bincount(np.concatenate([holders[t] for t in step]), minlength=len(sets))
            depth += len(step)
            branch.append((depth, overlap))
        if depth == len(path):
            for other in np.flatnonzero(open_pairs):
                if component[other] != component[k]:
                    links.append((ids[i], ids[walk[other]]))
                    component[component == component[k]] = component[other]
    return links


def likely_members(families: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """The rows of ``families`` (``family``, ``id``, ``size``) without members that can be alike to no other."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("family", "id", "size", "profile")))

        for _, group in groupby(members(), key=lambda m: m[0]):
            family, ids, sizes, profiles = zip(*group)
            stays = possible_members(np.array(sizes), profiles, least)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(c)[stays], pa.int64()) for c in (family, ids, sizes)],
                                             ["family", "id", "size"])

    small = families.groupBy("family").agg(F.count("*").alias("n")).filter(f"n <= {PROFILED_MEMBERS}").select("family")
    profiles = sets.select(F.col("doc_id").alias("id"), "profile").filter("id IS NOT NULL").groupBy("id").agg(
        F.any_value("profile").alias("profile"), F.count("*").alias("n"))
    # Rows that share an id may have different texts, which no single profile describes.
    profiles = profiles.select("id", F.when(F.col("n") == 1, F.col("profile")).otherwise(F.lit(b"\xff" * 8)).alias("profile"))
    pruned = families.join(small, "family").join(profiles, "id").repartition("family").sortWithinPartitions("family", "id") \
        .select("family", "id", "size", "profile").mapInArrow(prune, "family long, id long, size long")
    return pruned.unionByName(families.join(small, "family", "left_anti").select("family", "id", "size"))


def similar_documents(docs: DataFrame, n: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``least``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null and empty texts are
    linked with nothing.  Rows that share a ``doc_id`` count as one document.  Rows
    without one are linked with nothing and have no component.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    sets = saved(ngram_sets(rows, n, least, ngram_frequencies(rows, n)), "ngram-sets")
    known = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = known.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    copies = known.select("doc_id", "set_key").join(first, "set_key") \
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a > b")

    distinct = known.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("rarest").alias("rarest"))
    holders = distinct.select("id", "size", F.explode("rarest").alias("gram"))
    # Sets that differ too much in size are never alike, so a gap in the sizes of a gram's holders parts them.
    sizes = Window.partitionBy("gram").orderBy("size", "id")
    gap = F.coalesce(F.lag("size").over(sizes) * least.denominator < F.col("size") * least.numerator, F.lit(False))
    near = Window.partitionBy("gram", "group")
    families = saved(
        holders.withColumn("gap", gap.cast("int")).withColumn("group", F.sum("gap").over(sizes))
        .withColumns({"family": F.min("id").over(near), "n": F.count("*").over(near)}).filter("n > 1")
        .select("family", "id", "size").distinct(), "families")
    families = saved(likely_members(families, sets, least), "families")
    # A large family is dealt out in blocks that bring every two of its parts together.
    large = families.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("parts")) \
        .filter("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = families.join(large, "family", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("id", "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = NgramHasher(n)

        def members():
            for batch in batches:
                columns = [batch.column(c) for c in ("family", "low", "high", "id", "text")]
                for i in range(batch.num_rows):
                    yield tuple(c[i].as_py() for c in columns)

        for _, group in groupby(members(), key=lambda m: m[:3]):
            ids, found = zip(*((m[3], hashed(m[4])) for m in group))
            links = tree_links(list(ids), list(found), least) if len(ids) > 1 else []
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    # Texts outside all families stay where they are, however many families there are.
    texts = rows.filter("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = texts.filter(in_filter(families.select("id"), F.col("id")))
    links = blocks.join(texts, "id").repartition("family", "low", "high") \
        .sortWithinPartitions("family", "low", "high", "id") \
        .select("family", "low", "high", "id", "text").mapInArrow(join, "a long, b long")
    components = connected_components(links.unionByName(copies))
    return sets.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def in_filter(ids: DataFrame, column: Column) -> Column:
    """Whether ``column`` may be among the ids in the only column of ``ids``: true for all of these, and for few others."""
    held = hash_filter(ids.select(F.xxhash64(ids.columns[0]).alias("hash")))
    return F.pandas_udf(lambda hashes: pd.Series(passes(hashes.to_numpy(), held)), "boolean")(F.xxhash64(column))


def drop_similar(docs: DataFrame, n: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest ``doc_id``; columns stay as they are.

    Rows that share a ``doc_id`` are documents of their own: one goes only if its text is similar to
    a kept one.  Documents without words, and rows without an id, all stay.
    """
    row = free_name(docs, "row")
    counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = saved(counts.filter("n > 1").select("doc_id"), "repeated-ids")
    number = F.col("doc_id").cast("long")
    after = (docs.agg(F.max(number)).first()[0] or 0) + 1
    # Rows with a repeated id get numbers of their own, fixed by writing them.
    again = saved(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
                  .withColumn(row, F.lit(after) + F.monotonically_increasing_id()), "repeated-rows")
    numbered = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).withColumn(row, number).unionByName(again)
    groups = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text"), n, least)
    gone = saved(groups.filter("component_id < doc_id").select(F.col("doc_id").alias(row)), "similar")
    # Most rows are surely kept, and need no join.
    maybe = in_filter(gone, F.col(row))
    return numbered.filter(~maybe).unionByName(numbered.filter(maybe).join(gone, row, "left_anti").select(*numbered.columns)) \
        .select(*docs.columns)


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 90% of their three-word shingles."""
    return similar_documents(read_corpus(spark, data_dir, "documents"), n=3, least=Fraction(9, 10))
