"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, small_slices, without_rejected

UNDETERMINED = "und"
_BUCKET_BITS = 15
_LETTER = regex.compile(r"\p{L}")
_PREDICTED = "doc_id long, lang_pred string, score double, ambiguous boolean"
_PREDICTED_ARROW = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("feature", pa.int32()), ("weight", pa.float64())])


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of every 2- and 3-byte gram of the lower-cased text."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    pairs = b[:-1] << np.uint32(8) | b[1:]
    codes = np.concatenate([pairs[:-1] << np.uint32(8) | b[2:], pairs | np.uint32(1 << 24)])
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)).astype(np.int32)


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1/-1 per language and a column per binary classifier.

    Up to seven languages get every split into two sides; more get random
    balanced columns, 15 for each doubling of the languages.
    """
    if n_languages <= 7:
        columns = [[1 if i == 0 or code >> (i - 1) & 1 else -1 for i in range(n_languages)] for code in range(2 ** max(0, n_languages - 1) - 1)]
        return np.array(columns or [[1] * n_languages], float).T
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(n_languages) % 2, 1.0, -1.0)
    return np.stack([rng.permutation(half) for _ in range(15 * int(np.ceil(np.log2(n_languages))))], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Binary n-gram classifiers and the codewords that they spell."""

    languages: tuple[str, ...]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: log odds of a gram between the two sides
    centre: np.ndarray  # per bit: margin halfway between the sides
    spread: np.ndarray  # per bit: half the distance between the sides

    def scores(self, text: str) -> np.ndarray:
        """A probability per language from the loss-weighted distance to its codeword."""
        margin = self.weights[ngram_buckets(text)].mean(axis=0)
        side = (margin - self.centre) / self.spread
        losses = np.exp(-self.codes * np.clip(side, -3, 3)) @ (self.spread / self.spread.sum())
        weight = np.exp(-4 * (losses - losses.min()))
        return weight / weight.sum()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of every row that has both.

    Gram frequencies per language are summed on the executors; only that table,
    of at most 32,768 numbers for each language, comes to the driver.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_slices(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                if _LETTER.search(text):
                    grams = ngram_buckets(text)
                    total = sums.setdefault(lang, np.zeros(1 << _BUCKET_BITS))
                    total += np.bincount(grams, minlength=1 << _BUCKET_BITS) / len(grams)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield record_batch(_COUNTS_ARROW, [[lang] * len(used), used.astype(np.int32), total[used]])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(frequencies, "lang string, feature int, weight double").groupBy("lang", "feature").agg(F.sum("weight").alias("weight")).toArrow()
    languages = tuple(sorted(set(table["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), *(np.zeros((1, 1)) for _ in range(4)))
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[x] for x in table["lang"].to_pylist()], table["feature"].to_numpy()] = table["weight"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.stack([shares[codes[:, b] == sign].mean(axis=0) if (codes[:, b] == sign).any() else shares.mean(axis=0) for b in range(codes.shape[1])], axis=1)
    up, down = side(1), side(-1)
    weights = np.log((up + 1e-6) / (down + 1e-6))
    high, low = (up * weights).sum(axis=0), (down * weights).sum(axis=0)
    return LanguageModel(languages, codes, weights, (high + low) / 2, np.maximum((high - low) / 2, 1e-9))


def identify_language(docs: DataFrame, model: LanguageModel, least_lead: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, ambiguous``.

    ``score`` is the nearest codeword's share of belief; ``ambiguous`` marks
    documents where it leads the second by less than ``least_lead``.  A text
    that is null or has no letter is ``und`` with score 0, as is every text when
    the model has seen no language.  Repeated rows are answered row by row;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                if not text or not known.languages or not _LETTER.search(text):
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                scores = known.scores(text)
                second, best = np.sort(np.append(scores, 0.0))[-2:]
                out.append((known.languages[int(scores.argmax())], float(best), bool(best - second < least_lead)))
            yield record_batch(_PREDICTED_ARROW, [batch.column("doc_id"), *(list(zip(*out)) or [[]] * 3)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, _PREDICTED)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    return without_rejected(docs, lambda texts: identify_language(texts, model).where("ambiguous"), "unidentified")
