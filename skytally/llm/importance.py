"""Drawing documents that resemble a target corpus, by hashed word runs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, small_slices, stored, text_bytes
from skytally.operators.ranking import with_row_number

#: A frequent word makes up at least one in so many of all words, so there are no more than that.
_FREQUENT = 1 << 16
#: The pairs of this many most frequent words have their checksums in a table.
_PAIRED = 256
#: Longer words are left to the checksum library; the others advance together, a byte at a time.
_LONG = 64

_ALL = np.uint32(0xFFFFFFFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([chr(i).isdigit() or "a" <= chr(i) <= "z" for i in range(128)] + [True] * 128)
_STEP = np.array([crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)  # the register, from zero, after each byte

_WORDS_ARROW = pa.schema([("word", pa.binary()), ("n", pa.int64())])
_TOTALS_ARROW = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])
_WEIGHTS = "doc_id long, n_words long, n_features long, weight long, score long"
_WEIGHTS_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight", "score")])


class Words(NamedTuple):
    """The words of some texts, each followed by one space."""

    text: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> Words:
        """Lower-cases A-Z; every byte but those of letters a-z, digits and non-ASCII characters separates words."""
        text = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        inside = _IN_WORD[text]
        after = np.zeros(len(text), bool)
        after[1:] = inside[:-1] & ~inside[1:]
        text[after] = ord(" ")
        limits = np.cumsum([len(t) + 1 for t in texts])
        owners = np.searchsorted(limits, np.flatnonzero(after), side="right")
        text = text[inside | after]
        return Words(text, np.flatnonzero(text == ord(" ")), owners)

    def values(self) -> pa.Array:
        """Each word with its space."""
        offsets = np.append(0, self.ends + 1).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.ends), [None, pa.py_buffer(offsets), pa.py_buffer(self.text)])


def _advance(registers: np.ndarray, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes from ``starts`` to ``stops``."""
    lengths = stops - starts
    order = np.argsort(-np.minimum(lengths, _LONG + 1).astype(np.int16), kind="stable")
    n_long = int(np.count_nonzero(lengths > _LONG))
    out, at, left = registers[order], starts[order], lengths[order]
    for i in range(n_long):
        out[i] = crc32(text[at[i] : at[i] + left[i]].tobytes(), int(out[i] ^ _ALL)) ^ 0xFFFFFFFF
    out_short, at, left = out[n_long:], at[n_long:], left[n_long:]
    for k in range(int(left[0]) if len(left) else 0):
        n = np.searchsorted(-left, -k)  # so many are longer than k bytes
        now = out_short[:n]
        out_short[:n] = _STEP[(now ^ text[at[:n] + k]) & 255] ^ (now >> 8)
    back = np.empty_like(out)
    back[order] = out
    return back


class Vocabulary(NamedTuple):
    """Frequent words, the most frequent first, with their registers, and the registers of pairs of the first of them."""

    words: pa.Array
    registers: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def of(words: list[bytes]) -> Vocabulary:
        register = lambda run: crc32(run) ^ 0xFFFFFFFF
        first = words[:_PAIRED]
        pairs = np.zeros((_PAIRED, _PAIRED), np.uint32)
        for i, one in enumerate(first):
            pairs[i, : len(first)] = [register(one + two[:-1]) for two in first]
        return Vocabulary(pa.array(words, pa.binary()), np.array([register(word[:-1]) for word in words], np.uint32), pairs)


def feature_buckets(words: Words, known: Vocabulary, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The owner and bucket of every run of one to three words of a text.

    Frequent words and pairs take their registers from the vocabulary, and all
    other runs go through the checksum; both give the same number.
    """
    text, ends, owners = words
    starts = np.append(0, ends[:-1] + 1) if len(ends) else ends
    place = pc.fill_null(pc.index_in(words.values(), value_set=known.words), -1).to_numpy(zero_copy_only=False)
    one = np.full(len(ends), _ALL)
    one[place >= 0] = known.registers[place[place >= 0]]
    rest = np.flatnonzero(place < 0)
    one[rest] = _advance(one[rest], text, starts[rest], ends[rest])

    two, first, second = one[:-1].copy(), place[:-1], place[1:]
    listed = (first >= 0) & (first < _PAIRED) & (second >= 0) & (second < _PAIRED)
    two[listed] = known.pairs[first[listed], second[listed]]
    rest = np.flatnonzero(~listed)
    two[rest] = _advance(two[rest], text, ends[rest], ends[rest + 1])
    three = _advance(two[:-1], text, ends[1:-1], ends[2:])

    whole = [np.ones(len(ends), bool), owners[:-1] == owners[1:], owners[:-2] == owners[2:]]
    registers = np.concatenate([r[w] for r, w in zip((one, two, three), whole, strict=True)])
    owner = np.concatenate([owners[: len(w)][w] for w in whole])
    return owner, ((registers ^ _ALL) % np.uint32(buckets)).astype(np.int64)


def _vocabulary(texts: DataFrame) -> Vocabulary:
    """The frequent words of all texts.

    A slice of texts leaves out words that are rare in it, so a word near the
    limit may be missed.  That costs time only: its runs are then checksummed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            values = Words.of(text_bytes(batch.column("text"))).values()
            counted = pc.value_counts(values)
            often = counted.filter(pc.greater_equal(counted.field("counts"), max(2, len(values) // _FREQUENT)))
            yield record_batch(_WORDS_ARROW, [often.field("values"), often.field("counts")])
            yield record_batch(_WORDS_ARROW, [[None], [len(values)]])

    counts = stored(texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_words = (counts.where("word is null").first() or {"n": 0})["n"]
    frequent = counts.where(F.col("word").isNotNull() & (F.col("n") * _FREQUENT >= n_words)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return Vocabulary.of(frequent["word"].to_pylist())


def _bucket_totals(texts: DataFrame, known: Vocabulary, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_slices(batches):
            total += np.bincount(feature_buckets(Words.of(text_bytes(batch.column("text"))), known, buckets)[1], minlength=buckets)
        yield record_batch(_TOTALS_ARROW, [np.arange(buckets), total])

    table = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return total


def _noise(doc_id: int | None, seed: int) -> int:
    """The document's fixed draw from a Gumbel distribution, in thousandths."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Every document with its likeness to ``target``, and the rank of those drawn.

    Returns ``doc_id, n_words, n_features, weight, score, rank``.  Features are
    runs of one to three words, hashed into ``buckets``.  A bucket's gain is the
    logarithm, in thousandths, of how much likelier it is in the target than in
    all of ``docs``; a document's weight is the gain of its features.  Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn without replacement: those with the highest weight plus Gumbel noise,
    which a hash of the id fixes.  Ties go to the smaller id.

    A null text has no words and weight 0.  Repeated rows are documents of their
    own and share their noise; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = _vocabulary(docs)
    all_docs, wanted = _bucket_totals(docs, known, buckets), _bucket_totals(target, known, buckets)
    n_docs, n_wanted = int(all_docs.sum()) + buckets, int(wanted.sum()) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * n_docs / ((s + 1) * n_wanted))) for s, t in zip(all_docs.tolist(), wanted.tolist(), strict=True)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words = Words.of(text_bytes(batch.column("text")))
            owner, bucket = feature_buckets(words, known, buckets)
            n_words, n_features = (np.bincount(owners, minlength=len(batch)) for owners in (words.owners, owner))
            weight = np.bincount(owner, gains[bucket], len(batch)).astype(np.int64)  # whole numbers, exact as doubles
            noise = np.array([_noise(doc_id, seed) for doc_id in batch.column("doc_id").to_pylist()])
            yield record_batch(_WEIGHTS_ARROW, [batch.column("doc_id"), n_words, n_features, weight, weight + noise])

    weighed = stored(docs.mapInArrow(weigh, _WEIGHTS), "importance")
    long_enough = F.col("n_words") >= least_words
    most = weighed.where(long_enough).count() * percent // 100
    ranked = with_row_number(weighed.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
