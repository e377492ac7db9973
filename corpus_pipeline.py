"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which ``run``
stores before the next stage reads it, so ``docs`` is always a table read from
files.  All but the last keep the columns of ``documents``.

Stages that read texts in Python set the session's limit for a batch of rows, so
that the memory of a task does not follow the length of 10,000 texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import exact_dedup, jobs, language, mixing, near_dedup, packing
from skytally.llm.staging import numbered, stored
from skytally.sources.tables import load

#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with its rows handed to Python in batches of about ``BATCH_BYTES``, also when the result is read later."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, root)

    return limited


@in_small_batches
def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a clear language; those without letters or of ambiguous language go."""
    return language.keep_identified(numbered(docs), language.fit_languages(docs))


@in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(numbered(docs))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(numbered(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in shuffled order."""
    return mixing.mix_sources(docs).select(*docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
