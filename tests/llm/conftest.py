import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null, empty, blank, very long, repeated and tied ones, and one without an id."""
    texts = [None, "", " \n\t ", "one", "one", "a b c d e f g h i j k l", LONG, LONG + " end", "é ñ あ 😀 \x00 \\ ▁"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "a b c d e f g h i j k m", None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def stored(spark, sf001):
    """The stored documents with two more columns, one named like an operator's own."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return docs.withColumns({"size": F.lit(1), "score": F.lit("made up")})
