"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotesense.llm.common import read_corpus, saved, tokenizer_file
from quotesense.llm.decontamination import drop_contaminated
from quotesense.llm.ngram_join import drop_similar
from quotesense.llm.piece_codec import encode_pieces
from quotesense.llm.quality import accepted, fitted_model
from quotesense.llm.secrets import redact_secrets


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return accepted(docs, fitted_model(docs, read_corpus(spark, data_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word n-grams."""
    return drop_similar(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return redact_secrets(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text to the ids that a model trains on."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", hide_secrets),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
