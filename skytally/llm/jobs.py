"""The text operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import exact_dedup, importance, language, main_text, merge_codec, mixing, near_dedup, packing, prefix_trie, repeated_spans, toxicity, vector_forest, warc
from skytally.plans.workspace import new_run_folder
from skytally.sources.tables import load


def _hash_slot(slots: int) -> Column:
    """The document's fixed slot, by which labelled rows are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % slots


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_dedup.exact_groups(load(spark, root, "documents"), keep="largest")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated to smoothed source weights, in shuffled order."""
    return mixing.mix_sources(load(spark, root, "documents"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a WARC archive and read back, payloads checked by digest."""
    folder = new_run_folder(spark, "web-archive")
    warc.write_pages(load(spark, root, "pages"), folder)
    return warc.archived_pages(warc.read_chunks(spark, folder, with_data=False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled rows outside the held-out quarter."""
    docs = load(spark, root, "documents")
    held_out = _hash_slot(4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fifth."""
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    held_out = _hash_slot(5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(load(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    vectors = load(spark, root, "embeddings")
    return vector_forest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(load(spark, root, "documents"), tokenizer_path())


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as digests."""
    ranks = merge_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = load(spark, root, "documents").select("doc_id", "text")
    decoded = merge_codec.decode_ids(merge_codec.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, with the ranks of the twentieth that is drawn."""
    drawn = importance.resample(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each begun with up to five turns of the first of its hundred."""
    source = F.col("conv_id") - F.pmod("conv_id", F.lit(100))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return prefix_trie.conversation_trie(load(spark, root, "conversations"), source, taken).drop("ref")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicate_groups(load(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of 50-byte strings that an earlier document has."""
    cleaned = repeated_spans.remove_repeated_spans(load(spark, root, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
