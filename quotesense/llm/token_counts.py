"""Token counts by rank-synchronous merging of symbol arrays.

Spans of text are held back to back in one array of symbols.  In each step,
every span merges its pair of lowest rank, all spans at once; a span is done when
none of its neighbours can merge.  The symbols left are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotesense.llm.common import read_corpus, tokenizer_file
from quotesense.llm.pieces import PieceVocabulary, load_vocabulary, normalised, span_pattern

NO_MERGE = np.iinfo(np.int32).max
CHUNK_CHARS = 2_000_000
MEMO_SPANS = 400_000


class MergeTable:
    """Symbols, their token counts, and the rank and result of every pair that merges."""

    def __init__(self, vocabulary: PieceVocabulary):
        names = list(vocabulary.pieces)
        # Characters without a piece never merge; they count one token for each of their bytes.
        self.cost = np.array([1] * len(names) + [1, 2, 3, 4], np.int64)
        self.width = len(self.cost)
        symbol = {name: i for i, name in enumerate(names)}
        code = np.arange(0x110000)
        self.of_char = (len(names) + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)).astype(np.int32)
        for name, i in symbol.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        scores = np.array([-vocabulary.pieces[n][1] for n in names])
        distinct, rank, times = np.unique(scores, return_inverse=True, return_counts=True)
        self.tied = times > 1
        merges = {symbol[n[:k]] * self.width + symbol[n[k:]]: symbol[n]
                  for n in names for k in range(1, len(n)) if n[:k] in symbol and n[k:] in symbol}
        self.keys = np.array(sorted(merges), np.int64)
        self.into = np.array([merges[k] for k in self.keys.tolist()], np.int32)
        self.rank = rank[self.into].astype(np.int32)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting symbol for each pair of neighbours."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.rank[at], NO_MERGE), self.into[at]

    def count(self, spans: list[str]) -> np.ndarray:
        """Tokens of each span; spans must not be empty."""
        total = np.zeros(len(spans), np.int64)
        if not spans:
            return total
        lengths = np.fromiter(map(len, spans), np.int64, len(spans))
        owner = np.repeat(np.arange(len(spans)), lengths)
        symbols = self.of_char[np.frombuffer("".join(spans).encode("utf-32-le", "surrogatepass"), np.uint32)]
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        into = np.zeros(len(symbols), np.int32)
        rank[:-1], into[:-1] = self.pairs(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = NO_MERGE
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_MERGE
            if done.any():
                total[owner[starts[done]]] = np.add.reduceat(self.cost[symbols], starts)[done]
                stay = np.repeat(~done, sizes)
                symbols, owner, rank, into = symbols[stay], owner[stay], rank[stay], into[stay]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of overlapping pairs, as in "aaa", every second one merges.  Where several
            # pieces share a rank, only the first pair of the span merges in this step.
            index = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, index, 0))
            first = np.diff(owner[at], prepend=-1) != 0
            at = at[np.where(self.tied[rank[at]], first, (index - run) % 2 == 0)]
            symbols[at] = into[at]
            last = rank[at + 1] == NO_MERGE
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, owner, rank, into = symbols[stay], owner[stay], rank[stay], into[stay]
            for i in (moved, moved[moved > 0] - 1):
                j = np.minimum(i + 1, len(symbols) - 1)
                r, to = self.pairs(symbols[i], symbols[j])
                rank[i] = np.where((owner[i] == owner[j]) & (i != j), r, NO_MERGE)
                into[i] = to
        return total


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, as the SentencePiece library counts tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row.  A null or empty text has
    0 of both.  Other columns of ``docs`` are ignored; repeated rows are
    counted each.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pattern, known = MergeTable(vocabulary), span_pattern(vocabulary), {}

        def chunk_counts(texts: list[str]) -> list[int]:
            nonlocal known
            spans = [pattern.findall(t) for t in texts]
            new = list(set().union(*spans).difference(known))
            if len(known) + len(new) > MEMO_SPANS:
                known, new = {}, list(set().union(*spans))
            known.update(zip(new, table.count(new).tolist()))
            return [sum(map(known.__getitem__, s)) for s in spans]

        for batch in batches:
            counts, chunk, chars, n_bytes = [], [], 0, []
            for value in batch.column("text"):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
                chunk.append(normalised(text))
                chars += len(text)
                if chars > CHUNK_CHARS:
                    counts += chunk_counts(chunk)
                    chunk, chars = [], 0
            counts += chunk_counts(chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under the 32k-piece BPE model."""
    return count_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
