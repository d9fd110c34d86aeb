"""The quality classifier: accuracy on rows that it has not learnt from, and odd inputs."""

import os

from pyspark.sql import functions as F

from quotesense.llm.quality import CLASSES, WIDTH, context_vectors, document_quality, fit_quality, held_out, score_quality


def test_held_out_accuracy(spark, sf001):
    data_dir = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = document_quality(spark, data_dir).filter("held_out").join(labels, "doc_id").collect()
    right = {q: [r.predicted == q for r in scored if r.quality == q] for q in (0, 1)}
    assert sum(right[0]) / len(right[0]) > 0.9 and sum(right[1]) / len(right[1]) > 0.98


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    model = fit_quality(no_docs, no_docs.withColumn("quality", F.lit(1)))
    scored = score_quality(odd_docs.withColumn("score", F.lit("made up")), model)
    assert sorted(scored.columns) == sorted([*odd_docs.columns, "score"])
    assert [r.score for r in scored.collect()] == [0.5] * odd_docs.count()
    assert score_quality(no_docs, model).count() == 0
    one_label = fit_quality(odd_docs, odd_docs.withColumn("quality", F.lit(1)))
    assert all(r.score > 0.5 for r in score_quality(odd_docs, one_label).collect())
    assert [r.h for r in spark.range(4).select(held_out(F.col("id")).alias("h")).collect()].count(None) == 0


def test_word_vectors_are_collected_once(spark, odd_docs, monkeypatch):
    received, collect = [], type(odd_docs).collect

    def measured(df):
        rows = collect(df)
        received.extend(len(v) for row in rows for v in row if isinstance(v, (bytes, bytearray)))
        return rows

    monkeypatch.setattr(type(odd_docs), "collect", measured)
    assert context_vectors(odd_docs).any()
    assert sum(received) == CLASSES * WIDTH * 4
