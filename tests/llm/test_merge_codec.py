"""Encoding and decoding compared with a tokenizer library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from skytally.llm import jobs, merge_codec

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return merge_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_back(spark, ranks, library):
    texts = [
        None, "", "!", "!!", "It's 12345 o'clock, isn't it?\n\n  Yes. ", "<|endoftext|>", "\0\x01 tab\there", "a" * 5_000, " " * 3_000,
        "  \u0085 x​", "Ünïcödé 漢字 \U0001f600\U0001f468‍\U0001f469", "zqxj vkwq zqxj zqxj vkwq", "٣ ½ ²³",
    ]
    rows = [(i, text, "kept") for i, text in enumerate(texts + texts[:6])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = merge_codec.decode_ids(merge_codec.encode_texts(frame, ranks), ranks).collect()
    assert len(found) == len(rows) and {row.word for row in found} == {"kept"}
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_no_texts(spark, ranks):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert merge_codec.decode_ids(merge_codec.encode_texts(frame, ranks), ranks).count() == 0


def test_every_merge_has_one_pair(ranks):
    merges = merge_codec.ranked_merges(ranks)
    assert len(merges) == len(ranks) - 256


def test_all_documents_come_back(spark, data_dir):
    different = jobs.token_round_trip(spark, f"{data_dir}/sf0.001").join(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS whole"), "doc_id"
    )
    assert different.where("decoded_sha256 <> whole").count() == 0
