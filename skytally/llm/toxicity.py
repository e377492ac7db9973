"""Toxicity from a learned, weighted lexicon found by Aho-Corasick matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, small_slices, stored

#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "clown nose", "circus clown", "pond scum", "soap scum")

#: Letters of other scripts, and characters written in place of letters, with the letter they look like.
_LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝ" + "αεικνορτυχ" + "013457@$", "aeopcyxijshdqw" + "aeiknoptux" + "oieast" + "as", strict=True))
_INVISIBLE = (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)
_WORD = regex.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 13)
_STEMS_ARROW = pa.schema([("stem", pa.string()), ("docs", pa.int64())])
_SIGNALS_ARROW = pa.schema([("doc_id", pa.int64()), ("weight", pa.float64()), ("n_words", pa.int64()), ("n_matches", pa.int64())])

_FOLDING = {ord(k): "i" if v == "l" else v for k, v in _LOOKALIKES.items()} | {ord("l"): "i"} | dict.fromkeys(_INVISIBLE)


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digits as Latin letters.

    ``l`` becomes ``i``, since 1 stands for both.  Accented letters stay, as many
    languages tell words apart by them.
    """
    return text.lower().translate(_FOLDING)


class Matcher:
    """Finds words that begin with a lexicon stem in folded text, except inside exception phrases."""

    def __init__(self, lexicon: dict[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for stem, weight in lexicon.items():
            self.automaton.add_word(stem, (len(stem), weight))
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase), None))
        self.automaton.make_automaton()
        self.empty = not len(self.automaton)

    def weights(self, folded: str) -> list[float]:
        """The weight of each match."""
        return [weight for _, weight in self.matches(folded)]

    def matches(self, folded: str) -> list[tuple[str, float]]:
        """The stem and weight of each match."""
        if self.empty:
            return []
        found, excepted = [], []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end + 1 - length
            if start and folded[start - 1].isalpha():
                continue
            (excepted if weight is None else found).append((start, end, weight))
        return [(folded[start : end + 1], w) for start, end, w in found if not any(a <= start and end <= b for a, b, _ in excepted)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...]  # of 1, the matched weight, and the matched weight in a hundred words

    def scores(self, weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(weight, n_words) @ np.array(self.coefficients), -30, 30)))


def _features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(n_words, 1))], axis=1)


def _common_stems(texts: DataFrame, least_docs: float, most: int) -> dict[str, int]:
    """Word beginnings that at least ``least_docs`` of the texts hold, with their number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update({word[:n] for word in set(_WORD.findall(fold(text or ""))) for n in _STEM_LENGTHS if n <= len(word)})
        yield record_batch(_STEMS_ARROW, [list(found), list(found.values())])

    stems = texts.mapInArrow(count, "stem string, docs long").groupBy("stem").agg(F.sum("docs").alias("docs"))
    return dict(stems.where(F.col("docs") >= least_docs).orderBy(F.desc("docs"), "stem").limit(most).collect())


def _texts_with(texts: DataFrame, stems: dict[str, int]) -> dict[str, int]:
    """How many texts hold each of the stems."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = Matcher(dict.fromkeys(stems, 1.0)), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update({stem for stem, _ in matcher.matches(fold(text or ""))})
        yield record_batch(_STEMS_ARROW, [list(found), list(found.values())])

    return dict(texts.mapInArrow(count, "stem string, docs long").groupBy("stem").agg(F.sum("docs")).collect())


def _distinct_stems(weights: dict[str, float], docs: dict[str, int]) -> dict[str, float]:
    """One stem for each toxic word: as long as it keeps its texts, and none that begins with another."""
    longer = {stem[:-1] for stem in weights if docs[stem] >= 0.95 * docs.get(stem[:-1], 0)}
    chosen: dict[str, float] = {}
    for stem in sorted(weights, key=len):
        if stem not in longer and not any(stem[:n] in chosen for n in range(len(stem))):
            chosen[stem] = weights[stem]
    return chosen


def _signals(docs: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...]) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon, exceptions)
        for batch in small_slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                weights = matcher.weights(fold(text or ""))
                out.append((sum(weights), len((text or "").split()), len(weights)))
            yield record_batch(_SIGNALS_ARROW, [batch.column("doc_id"), *(list(zip(*out)) or [[]] * 3)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(match, "doc_id long, weight double, n_words long, n_matches long")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_stems: int = 20_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and how its matches turn into a score.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  At most ``most_rows`` of
    them are used, picked by a hash of the id; exact copies count once.  The
    lexicon holds beginnings of words, so that it covers their endings and
    compounds.  A stem enters when at least 2.5 % of the toxic texts have it, of
    those stems the ``most_stems`` most common, and when they have it over 20
    times as often as clean texts.  Its weight is the log of that ratio.
    """
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_labelled"), "toxic")
    sample = known.orderBy(F.xxhash64("_labelled"), "_labelled").limit(most_rows)
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "toxic")
    rows = stored(rows.dropDuplicates(["text"]), "toxicity-sample")
    counts = {bool(toxic): n for toxic, n in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(True, 0), counts.get(False, 0)

    in_toxic = _common_stems(rows.where("toxic = 1").select("text"), max(4, 0.025 * n_toxic), most_stems)
    in_clean = _texts_with(rows.where("toxic = 0").select("text"), in_toxic)
    ratio = {s: np.log((n + 0.5) / (n_toxic + 1)) - np.log((in_clean.get(s, 0) + 0.5) / (n_clean + 1)) for s, n in in_toxic.items()}
    lexicon = _distinct_stems({s: float(r) for s, r in ratio.items() if r > 3}, in_toxic)

    seen = _signals(rows, lexicon, exceptions).join(rows.select("doc_id", "toxic"), "doc_id").select("weight", "n_words", "toxic").toArrow()
    x = _features(seen["weight"].to_numpy(), seen["n_words"].to_numpy())
    return ToxicityModel(lexicon, exceptions, tuple(_logistic(x, seen["toxic"].to_numpy().astype(float))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept is not shrunk."""
    beta, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-3, *[1.0] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
    return beta


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1), ``predicted`` (score >= 0.5), ``n_matches``.

    A null or empty text gets the score of a text without matches.  Repeated
    rows are scored row by row; other columns are ignored.
    """
    found = _signals(docs, model.lexicon, model.exceptions)
    one, total, share = (F.lit(float(c)) for c in model.coefficients)
    words = F.greatest(F.col("n_words"), F.lit(1))
    score = 1 / (1 + F.exp(-(one + total * F.log1p("weight") + share * F.log1p(100 * F.col("weight") / words))))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "n_matches")
