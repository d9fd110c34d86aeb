"""Operators that return the caller's columns leave them as they are, whatever their names."""

from pyspark.sql import functions as F

from quotesense.llm.decontamination import drop_contaminated
from quotesense.llm.ngram_join import drop_similar
from quotesense.llm.quality import accepted, fit_quality
from quotesense.llm.secrets import redact_secrets

NAMES = ["secrets", "score", "has", "lower", "words", "row", "kept", "passages", "n_words", "size", "_has", "_lower", "_words"]


def test_columns_of_any_name_stay(spark):
    # Made up: one text with an invented password, one that quotes the benchmark.
    texts = ["password = hunter2hunter2", "one two three four five six seven eight nine ten eleven", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string") \
        .withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in NAMES})
    benchmark = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    found = {
        "redact": (redact_secrets(docs), 3), "similar": (drop_similar(docs), 3),
        "contaminated": (drop_contaminated(docs, benchmark), 2), "joined": (drop_contaminated(docs, benchmark, max_windows=1), 2),
        "quality": (accepted(docs, fit_quality(docs, labels), 0.0), 3)}
    for name, (kept, n) in found.items():
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) == n, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES), name
    assert "hunter2" not in found["redact"][0].filter("doc_id = 0").first().text
