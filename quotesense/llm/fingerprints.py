"""Threshold-scaled fingerprints of texts.

A fingerprint keeps every shingle hash up to a fixed fraction of the hash range, so
it grows with its text, and two fingerprints can be merged or compared however
unequal their texts are.  A text with too few hashes in that fraction keeps its
smallest ones beyond it, and says up to which value it is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesense.llm.common import bound_once

SHINGLE = 5
SCALE = 8
LEAST = 32
TOP = "ffffffff"


def _shingles(text: Column) -> Column:
    """32-bit hashes of each run of five words; of all words, where there are fewer."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+", -1), lambda w: w != "")

    def of(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE), lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE))), 32))
        return F.when(F.size(hashes) >= SHINGLE, runs) \
            .when(F.size(hashes) > 0, F.array(F.shiftrightunsigned(F.xxhash64(hashes), 32))) \
            .otherwise(F.array().cast("array<bigint>"))

    return bound_once(F.transform(words, lambda w: F.xxhash64(w)), of)


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 8, "0"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: eight-digit hex numbers joined by commas.

    The first number is the value up to which the fingerprint is complete, the
    others are the retained hashes in order.  Equal texts have equal
    fingerprints; null and empty texts have one without hashes.
    """
    limit = (1 << 32) // SCALE

    def few(smallest: Column) -> Column:
        bound = F.when(F.size(smallest) < LEAST, F.lit(TOP)).otherwise(_hex(F.element_at(smallest, -1)))
        return F.concat(F.array(bound), F.transform(smallest, _hex))

    def sketch(every: Column) -> Column:
        # Enough hashes up to the limit: those.  Else the smallest of all, complete up to the last of them.
        smallest = F.slice(F.sort_array(F.array_distinct(every)), 1, LEAST)
        return bound_once(F.sort_array(F.array_distinct(F.filter(every, lambda h: h <= limit))), lambda low: F.when(
            F.size(low) >= LEAST, F.concat(F.array(_hex(F.lit(limit))), F.transform(low, _hex))).otherwise(
            bound_once(smallest, few)))

    return F.array_join(bound_once(_shingles(text), sketch), ",")


def _compared(one: Column, other: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct: the hashes ``a`` and ``b`` of two fingerprints in the range where both are complete."""

    def compare(pair: Column) -> Column:
        bound = F.least(pair["one"][0], pair["other"][0])

        def within(side: str) -> Column:
            return F.filter(F.slice(pair[side], 2, F.size(pair[side])), lambda h: h <= bound)

        return bound_once(F.struct(within("one").alias("a"), within("other").alias("b")), use)

    return bound_once(F.struct(F.split(one, ",").alias("one"), F.split(other, ",").alias("other")), compare)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of the texts behind two fingerprints.

    Exact where both texts are short.  1 for equal fingerprints, 0 where only one text has words.
    """

    def share(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        union = F.size(sets["a"]) + F.size(sets["b"]) - common
        return F.when(union > 0, common / union).otherwise(F.lit(0.0))

    return F.when(one == other, F.lit(1.0)).otherwise(_compared(one, other, share))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share (0 to 1) of the shingles of ``part``'s text that ``whole``'s text has too.

    Null where ``part`` has no hashes in the range in which both fingerprints are complete.
    """
    return _compared(part, whole, lambda sets: F.try_divide(
        F.size(F.array_intersect(sets["a"], sets["b"])), F.size(sets["a"])))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of all shingles of both texts."""
    limit = _hex(F.lit((1 << 32) // SCALE))

    def sketch(every: Column) -> Column:
        low = F.filter(every, lambda h: h <= limit)
        return F.when(F.size(low) >= LEAST, F.concat(F.array(limit), low)) \
            .when(F.size(every) >= LEAST, F.concat(F.array(F.get(every, F.lit(LEAST - 1))), F.slice(every, 1, LEAST))) \
            .otherwise(F.concat(F.array(F.lit(TOP)), every))

    return F.array_join(_compared(one, other, lambda sets: bound_once(
        F.sort_array(F.array_union(sets["a"], sets["b"])), sketch)), ",")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, replacing a column of that name."""
    return docs.withColumn(name, fingerprint(F.col(text)))
