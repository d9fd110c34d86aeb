"""Helpers for operators that work on texts as numpy arrays inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
#: A filter has 4 MB, whatever it holds.
FILTER_BITS = 1 << 25
FILTER_PARTS = 64


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Deal a binary column out in lists of neighbouring texts, about ``size`` bytes each; null is an empty text."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text.as_py() or b"")
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size for the numbers in column ``hash``, to be sent to every task.

    It lets every one of them pass, and few others while they are fewer than ``FILTER_BITS``.
    """
    width = FILTER_BITS // FILTER_PARTS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            place, part = batch.column("place").to_numpy(), batch.column("part").to_numpy()
            for p in np.unique(part):
                at = place[part == p]
                np.bitwise_or.at(parts.setdefault(int(p), np.zeros(width // 8, np.uint8)), at >> 3,
                                 (128 >> (at & 7)).astype(np.uint8))
        for p, bits in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([bits.tobytes()])], ["part", "bits"])

    bit = F.pmod("hash", F.lit(FILTER_BITS))
    places = hashes.select(F.floor(bit / width).cast("int").alias("part"), (bit % width).alias("place")).distinct()
    found = np.zeros((FILTER_PARTS, width // 8), np.uint8)
    for row in places.repartition("part").mapInArrow(gather, "part int, bits binary").collect():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def passes(hashes: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which of these 64-bit numbers the filter ``held`` lets pass."""
    bit = hashes.view(np.int64) % FILTER_BITS
    return (held[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
