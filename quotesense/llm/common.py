"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.session import work_dir
from quotesense.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored corpus table (``documents``, ``pages``, ``benchmark``, ...)."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def bound_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside the functions that ``use`` passes on."""
    return F.transform(F.array(value), use)[0]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and several readers share one evaluation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, so that a caller's columns stay as they are."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
