"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer chains a normaliser (one space in front, spaces as U+2581), the
pieces (read as a trie of characters) and byte fallback for characters without a
piece.  Composed with a text it gives a lattice whose arcs are pieces.  For a BPE
model, an arc that follows another costs nothing if merging their joint text gives
back just those two pieces, and is infinitely dear otherwise.  A path is finite
exactly when it is the model's own encoding, so each prefix keeps one arc.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotesense.llm.common import read_corpus, tokenizer_file
from quotesense.llm.pieces import SPACE, PieceVocabulary, load_vocabulary, normalised, span_pattern

MEMO_SPANS = 300_000
MEMO_PAIRS = 1_000_000
UNMERGED = float("-inf")
ARCS = ""


class SpanMemory(dict):
    """Remembers what ``compute`` gave for a span, as words recur.

    When the memory is full, spans not met since it was last full are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, span: str) -> bytes:
        ids = self.older.get(span)
        if ids is None:
            ids = self.compute(span)
        if len(self) >= MEMO_SPANS:
            self.older = dict(self)
            self.clear()
        self[span] = ids
        return ids


class PieceTransducer:
    """Encodes spans of normalised text to piece ids, and ids back to text."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.pieces = vocabulary.pieces
        self.scores = {p: score for p, (_, score) in self.pieces.items()}
        self.longest = max(map(len, self.pieces), default=1)
        self.start: dict = {}
        for piece in self.pieces:
            state = self.start
            for k, char in enumerate(piece, 1):
                arcs = state.get(ARCS, ())
                state = state.setdefault(char, {})
                if ARCS not in state:
                    read = piece[:k]
                    state[ARCS] = (read, *arcs) if k == 1 or read in self.pieces else arcs
        self.pattern = span_pattern(vocabulary)
        self.finite: dict[tuple[str, str], bool] = {}
        self.known = SpanMemory(self.span_ids)
        out = [b""] * vocabulary.size
        for piece, (i, _) in self.pieces.items():
            out[i] = piece.replace(SPACE, " ").encode()
        for b in range(256):
            out[vocabulary.bytes_from + b] = bytes([b])
        self.output = out

    def merged(self, text: str) -> list[str]:
        """The text's pieces by merging the best-scored neighbours, leftmost first."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, UNMERGED) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > UNMERGED:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], UNMERGED)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], UNMERGED)
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether the arc ``piece`` is finite after ``before`` (empty at the start)."""
        if len(self.finite) >= MEMO_PAIRS:
            self.finite.clear()
        finite = self.finite[before, piece] = self.merged(before + piece) == [x for x in (before, piece) if x]
        return finite

    def arcs(self, span: str, at: int) -> Iterator[str]:
        """Pieces that start at a position, longest first; its character alone is always the last."""
        state = self.start
        for char in span[at:at + self.longest]:
            if char not in state:
                break
            state = state[char]
        return iter(state.get(ARCS) or span[at])

    def shortest_path(self, span: str) -> list[str]:
        """The pieces on the one finite path through the span's lattice.

        Finite arcs cost nothing, so the first path to reach the end is the shortest.
        The longest arcs are tried first.  Only one finite path leads to a position, so
        one from which the end can't be reached is closed to all later tries.
        """
        finite, n, at, before = self.finite, len(span), 0, ""
        path: list[str] = []
        untried, closed = [self.arcs(span, 0)], set()
        while at < n:
            for piece in untried[-1]:
                if closed and at + len(piece) in closed:
                    continue
                free = finite.get((before, piece))
                if free or free is None and self.follows(before, piece):
                    path.append(piece)
                    at += len(piece)
                    before = piece
                    untried.append(self.arcs(span, at) if at < n else iter(()))
                    break
            else:
                closed.add(at)
                untried.pop()
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def span_ids(self, span: str) -> bytes:
        """Ids of one span as packed 32-bit integers."""
        found = []
        for piece in self.shortest_path(span):
            if piece in self.pieces:
                found.append(self.pieces[piece][0])
            else:
                found += [self.vocabulary.bytes_from + b for b in piece.encode("utf-8", "surrogatepass")]
        return array("i", found).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        spans = self.pattern.findall(normalised(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, spans)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.output.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text to piece ids.

    Returns ``doc_id``, ``ids`` (array<int>), ``n_tokens`` and ``restored``:
    whether decoding the ids gives the text back.  It is false only for texts that
    hold U+2581, which decodes as a space.  A null or empty text has no ids and
    counts as restored.  Other columns are ignored; repeated rows are encoded each.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [v.as_py() or "" for v in batch.column("text")]
                ids = [transducer.encode(t) for t in texts]
                sizes = np.fromiter(map(len, ids), np.int32, len(ids))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                restored = [transducer.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(sizes.astype(np.int64)), pa.array(restored, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, n_tokens long, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn ``ids`` back into ``text``; a null or empty list gives an empty text."""
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(vocabulary)
        for batch in batches:
            texts = [transducer.decode(np.array(v.as_py() or [], np.int64)) for v in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under the 32k-piece BPE model."""
    return encode_pieces(read_corpus(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
