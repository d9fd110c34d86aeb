"""Quality scores from random-indexing word vectors and a small neural network.

Words fall into a fixed number of hash classes.  Each class has a sparse random index
vector; its context vector is the sum of the index vectors found next to it.  A
document is the mean of its words' vectors.  A two-layer network scores it, and a
temperature fitted on rows that the network did not see makes the scores probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesense.llm.common import free_name, read_corpus

CLASSES = 1 << 14
WIDTH = 48
#: Context vectors are added up in so many parts.
VECTOR_PARTS = 16
REPEATED = 0
HIDDEN = 32
NEIGHBOURS = 2
#: The classifier is fitted on at most so many labelled rows, chosen by a hash of ``doc_id``.
FIT_ROWS = 8000
ACCEPT = 0.7
TOKEN = re.compile(r"\w+|[^\w\s]+")
MEMO_WORDS = 300_000
PIECE = 200_000


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The sparse index vector of each word class: four places, and +1 or -1 at each."""
    random = np.random.default_rng(11)
    places = random.random((CLASSES, WIDTH)).argsort(axis=1)[:, :4]
    return places, random.choice([-1.0, 1.0], (CLASSES, 4))


class WordClasses:
    """Turns a text into the classes of its words and runs of symbols.

    One that repeats any of the three before it counts as the word ``REPEATED``.
    """

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = TOKEN.findall((text or "").lower())
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = 1 + crc32(word.encode("utf-8", "surrogatepass")) % (CLASSES - 1)
        classes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        repeated = np.zeros(len(words), bool)
        for apart in (1, 2, 3):
            repeated[apart:] |= classes[apart:] == classes[:-apart]
        return np.where(repeated, REPEATED, classes)


def pooled(classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a document's words; zero for a text without words."""
    total = np.zeros(WIDTH)
    for start in range(0, len(classes), PIECE):
        total += vectors[classes[start:start + PIECE]].sum(axis=0, dtype=np.float64)
    return total / max(1, len(classes))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, network weights, the scale of its inputs, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: tuple
    temperature: float

    def scores(self, documents: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of pooled vectors."""
        return 1 / (1 + np.exp(-_logits(self.weights, (documents - self.mean) / self.spread) / self.temperature))


def _logits(weights: tuple, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = weights
    return np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -60, 60)


def _train(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-3) -> tuple:
    """Full-batch Adam on the logistic loss."""
    random = np.random.default_rng(5)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [0 * w for w in weights], [0 * w for w in weights]
    for t in range(1, steps + 1):
        w1, b1, w2, b2 = weights
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -60, 60))) - y) / len(y)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [x.T @ back + decay * w1, back.sum(axis=0), hidden.T @ error + decay * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** t)) / (np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)
    return tuple(weights)


def _calibrated(weights: tuple, x: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the lowest logistic loss."""
    logits = _logits(weights, x)
    choices = np.geomspace(0.25, 8, 60)
    return float(choices[np.argmin([np.logaddexp(0, np.where(y == 1, -1, 1) * logits / t).mean() for t in choices])])


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all word classes over ``docs``; a class never seen has a zero vector."""
    size = CLASSES * WIDTH

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_of, (places, signs) = WordClasses(), index_vectors()
        total, waiting, n_waiting = np.zeros(size), [], 0

        def add() -> None:
            if waiting:
                word, near = np.concatenate(waiting, axis=1)
                total[:] += np.bincount((word[:, None] * WIDTH + places[near]).ravel(), signs[near].ravel(), size)
                waiting.clear()

        for batch in batches:
            for text in batch.column("text"):
                every = classes_of(text.as_py())
                for start in range(0, len(every), PIECE):
                    words = every[start:start + PIECE]
                    for apart in range(1, min(NEIGHBOURS, len(words) - 1) + 1):
                        waiting += [np.stack([words[apart:], words[:-apart]]), np.stack([words[:-apart], words[apart:]])]
                    n_waiting += len(words)
                    if n_waiting > PIECE:
                        add()
                        n_waiting = 0
        add()
        yield pa.RecordBatch.from_arrays([pa.array(range(VECTOR_PARTS), pa.int32()), pa.array(
            [part.tobytes() for part in total.reshape(VECTOR_PARTS, -1)], pa.binary())], ["part", "vectors"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, vectors in zip(batch.column("part").to_pylist(), batch.column("vectors")):
                totals[part] = totals.get(part, 0) + np.frombuffer(vectors.as_py())
        for part, total in totals.items():
            total = total.reshape(-1, WIDTH)
            unit = (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([unit.tobytes()], pa.binary())],
                                             ["part", "vectors"])

    kinds = "part int, vectors binary"
    summed = docs.select("text").repartition(8).mapInArrow(gather, kinds).repartition("part").mapInArrow(unite, kinds)
    found = np.zeros((VECTOR_PARTS, size // VECTOR_PARTS), np.float32)
    for row in summed.collect():  # each vector once, however many tasks counted
        found[row.part] = np.frombuffer(row.vectors, np.float32)
    return found.reshape(CLASSES, WIDTH)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents with a ``quality`` in ``labels``; every fifth row calibrates.

    The documents are chosen by id, so that only the chosen texts leave the scan.
    Documents without a label are ignored.  Without both labels, every score is the
    smoothed share of label 1, one half if there are no rows.
    """
    labelled = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    sample = docs.select("doc_id").join(labelled, "doc_id").withColumn("order", F.xxhash64("doc_id"))
    chosen = sample.orderBy("order", "doc_id", "quality").limit(rows).select("doc_id", "quality").distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    vectors = context_vectors(texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_of = WordClasses()
        for batch in batches:
            found = [pooled(classes_of(t.as_py()), vectors).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int64()),
                                              pa.array(found, pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    known = sorted(texts.mapInArrow(features, f"doc_id {kind}, quality long, x array<double>").collect(),
                   key=lambda r: (crc32(f"fold {r.doc_id}".encode()), str(r.doc_id), r.x, r.quality))
    x, y = np.array([r.x for r in known]).reshape(-1, WIDTH), np.array([r.quality for r in known], float)
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        weights = np.zeros((WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log([share / (1 - share)])
        return QualityModel(vectors, np.zeros(WIDTH), np.ones(WIDTH), weights, 1.0)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    scaled, calibrates = (x - mean) / spread, np.arange(len(y)) % 5 == 0
    weights = _train(scaled[~calibrates], y[~calibrates])
    return QualityModel(vectors, mean, spread, weights, _calibrated(weights, scaled[calibrates], y[calibrates]))


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add ``name``, the probability of label 1, from the whole text; other columns and all rows stay.

    Null and empty texts get the score of a document without words.  An existing column
    of that name is replaced.
    """
    kept = docs.select(*(c for c in docs.columns if c != name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_of = WordClasses()
        for batch in batches:
            found = np.array([pooled(classes_of(t.as_py()), model.vectors) for t in batch.column("text")])
            scores = model.scores(found.reshape(-1, WIDTH))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))


def accepted(docs: DataFrame, model: QualityModel, least: float = ACCEPT) -> DataFrame:
    """The documents with a score of ``least`` or more; their columns stay as they are."""
    score = free_name(docs, "score")
    return score_quality(docs, model, score).filter(F.col(score) >= least).select(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """Rows that no classifier learns from: a fixed quarter by the CRC-32 of ``doc_id``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out quarter."""
    return fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fitted_model(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
