"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every text is a bag of runs of one to four characters, each run in one of a fixed number of hash
classes.  Counts per language come from all labelled texts.  The model is one table of log
probabilities; a batch of texts is scored by gathering its rows and adding them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesense.llm.arrays import text_chunks
from quotesense.llm.common import read_corpus
from quotesense.llm.quality import held_out

CLASS_BITS = 15
CLASSES = 1 << CLASS_BITS
ORDERS = 4
UNKNOWN = "und"
#: The model holds 256 KB for each language, so this bounds what is sent to every task.
MOST_LANGUAGES = 400
PIECE = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_classes(text: bytes) -> Iterator[np.ndarray]:
    """Hash classes of all runs of one to four characters, in pieces.

    Case is ignored, and every stretch without letters counts as one space.  A text without letters has none.
    """
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate([[32], np.where(letter, codes, 32)[keep], [32]]).astype(np.uint32)
    for start in range(0, len(codes), PIECE):
        piece = codes[start:start + PIECE + ORDERS - 1]
        found, runs = [], np.zeros(len(piece), np.uint32)
        for order in range(min(ORDERS, len(piece))):
            runs = (runs[:len(piece) - order] + piece[order:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            mixed = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(mixed[:PIECE] >> np.uint32(32 - CLASS_BITS))
        yield np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log shares, and the log probability of every hash class in each."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability; ``und`` and 0 without letters or languages."""
        total = np.tile(self.prior, (len(texts), 1))
        known = np.zeros(len(texts), bool)
        held: list[np.ndarray] = []
        owners: list[int] = []

        def add() -> None:
            if held:
                starts = np.cumsum([0, *map(len, held[:-1])])
                np.add.at(total, owners, np.add.reduceat(self.table[np.concatenate(held)], starts))
                held.clear()
                owners.clear()

        waiting = 0
        for i, text in enumerate(texts if self.languages else []):
            for classes in gram_classes(text):
                known[i] = True
                held.append(classes)
                owners.append(i)
                waiting += len(classes)
                if waiting * len(self.languages) > 4 * PIECE:
                    add()
                    waiting = 0
        add()
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of every text with a ``lang``; rows without one are ignored.

    Raises ValueError for more than ``MOST_LANGUAGES`` different labels, as the model would outgrow a task's memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = iter(batch.column("lang").to_pylist())
            for texts in text_chunks(batch.column("text")):
                for text in texts:
                    total = totals.setdefault(next(langs), np.zeros(CLASSES + 1, np.int64))
                    if len(totals) > MOST_LANGUAGES:
                        raise ValueError(f"more than {MOST_LANGUAGES} languages")
                    total[CLASSES] += 1
                    for classes in gram_classes(text):
                        total[:CLASSES] += np.bincount(classes, minlength=CLASSES)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "class", "n"])

    parts = labelled.filter("lang IS NOT NULL").select("lang", F.col("text").cast("binary")) \
        .mapInArrow(count, "lang string, class long, n long")
    summed = parts.groupBy("lang", "class").agg(F.sum("n").alias("n")).toArrow()
    languages, of = np.unique(np.array(summed["lang"].to_pylist(), object), return_inverse=True)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    counts = np.zeros((CLASSES + 1, len(languages)))
    counts[summed["class"].to_numpy(), of] = summed["n"].to_numpy()
    texts, grams = counts[CLASSES], counts[:CLASSES] + 0.5
    return LanguageModel(list(languages), np.log(texts / max(1, texts.sum())), np.log(grams / grams.sum(axis=0)))


def predict_languages(docs: DataFrame, model: LanguageModel, label: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every row, from the whole text alone.

    Columns of these two names are replaced; name others to keep them.  A null text, or one without letters, is ``und``.
    """
    kept = docs.select(*(c for c in docs.columns if c not in (label, score)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(texts) for texts in text_chunks(batch.column("text").cast(pa.binary()))]
            langs = [lang for part, _ in found for lang in part]
            scores = np.concatenate([np.zeros(0), *(part for _, part in found)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, label, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(label, T.StringType()),
                                              T.StructField(score, T.DoubleType())]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every stored document with a model of those outside the held-out quarter."""
    docs = read_corpus(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"))
    model = fit_languages(docs.filter(~out))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
