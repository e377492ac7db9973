"""The pipeline and its filters on documents that share ids or texts, all made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from skytally.llm import exact_dedup, language, near_dedup
from skytally.plans.workspace import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=40):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeinorst"), 5)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows], DOCS)


def test_documents_that_share_an_id_are_judged_one_by_one(spark):
    one, two, three = sentence(1), sentence(2), sentence(3)
    near = one.rsplit(" ", 1)[0]
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, None), (5, near)]
    docs = documents(spark, rows)
    exact = exact_dedup.drop_exact_copies(docs)
    assert exact.columns == docs.columns
    assert sorted(r.text or "" for r in exact.collect()) == sorted(["", one, two, three, near])
    kept = [r.text or "" for r in near_dedup.drop_near_copies(docs).collect()]
    assert len(kept) == 4 and {two, three, ""} < set(kept)
    assert near_dedup.drop_near_copies(docs.limit(0)).count() == exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def _kept_mb(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names) / 1e6


def test_filters_keep_no_copy_of_stored_documents(spark, work_dir):
    texts = [sentence(i, 2000) for i in range(100)]
    path = os.path.join(work_dir, "documents.parquet")
    documents(spark, [*enumerate(texts), (7, texts[3]), (7, texts[3])]).repartition(3).write.parquet(path)
    runs = f"{checkpoint_root(spark)}/skytally-runs".removeprefix("file:")
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_exact_copies):
        before = _kept_mb(runs)
        docs = spark.read.parquet(path)
        found = stage(spark, docs, work_dir)
        assert found.columns == docs.columns
        assert found.count() == (102 if stage is corpus_pipeline.identify_languages else 100)
        assert _kept_mb(runs) - before < 0.1 * _kept_mb(path)


def test_only_unclear_texts_go(spark):
    docs = documents(spark, [(1, sentence(1)), (1, "12 34"), (None, None), (None, sentence(2))])
    assert sorted(r.text for r in language.keep_identified(docs, language.fit_languages(docs)).collect()) == sorted([sentence(1), sentence(2)])


def test_whole_pipeline(spark, work_dir):
    texts = [sentence(i, 150) for i in range(30)]
    rows = [*enumerate(texts), *((100 + i, text) for i, text in enumerate(texts[:5])), (200, None), (7, texts[3])]
    documents(spark, rows).write.parquet(os.path.join(work_dir, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, work_dir).collect()
    assert pieces and {p.doc_id for p in pieces} <= {*range(30), *range(100, 105)}
    whole = {}
    for p in pieces:
        whole.setdefault(p.doc_id, [0, p.doc_tokens])[0] += p.length
    assert all(n % tokens == 0 for n, tokens in whole.values())  # a document may be drawn more than once


def test_python_gets_long_texts_in_small_batches(spark, work_dir):
    path = os.path.join(work_dir, "documents.parquet")
    documents(spark, [(i, sentence(i)) for i in range(20)]).write.parquet(path)
    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.pack_sequences):
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, spark.read.parquet(path), work_dir)
        assert long_texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5 << 20
