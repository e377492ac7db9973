"""BM25 neighbours of token pieces, and an order of pieces in which like ones stand together."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VOCABULARY = 1 << 16
_BLOCK_SEEDS = 512
_CENTRES, _ROUNDS = 64, 10
#: A term is scored by matrix product if over this share of a block's pairs have it on both sides.
_DENSE = 1 / 1000


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def term_counts(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each piece, the piece's place and the count, ordered by term and place."""
    keys = np.concatenate(pieces).astype(np.uint64) << np.uint64(32)
    keys |= np.repeat(np.arange(len(pieces), dtype=np.uint64), list(map(len, pieces)))
    keys.sort()
    starts = _run_starts(keys)
    counts, keys = np.diff(np.append(starts, len(keys))), keys[starts]
    return (keys >> np.uint64(32)).astype(np.uint16), keys.astype(np.uint32).astype(np.int64), counts


class Postings(NamedTuple):
    """For each distinct term, in order, the owners from its start to the next, with their weights."""

    terms: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    def only(self, wanted: np.ndarray) -> Postings:
        """The postings of the owners marked in ``wanted``, numbered anew from 0."""
        own = wanted[self.owners]
        kept = np.append(0, np.cumsum(own))[self.starts]
        used = np.diff(kept) > 0
        starts = np.append(kept[:-1][used], kept[-1])
        return Postings(self.terms[used], starts, (np.cumsum(wanted) - 1)[self.owners[own]], self.weights[own])

    def table(self, rows: np.ndarray, n_owners: int) -> np.ndarray:
        """The weights of the terms at ``rows``, a row for each."""
        out, place = np.zeros((len(rows), n_owners), np.float32), np.full(len(self.terms), -1)
        place[rows] = np.arange(len(rows))
        place = np.repeat(place, np.diff(self.starts))
        own = place >= 0
        out[place[own], self.owners[own]] = self.weights[own]
        return out


def index_pieces(pieces: list[np.ndarray], rarity: np.ndarray, mean_length: float, k1: float = 1.2, b: float = 0.75) -> Postings:
    """An inverted index of the pieces with each term's BM25 weight."""
    terms, owners, counts = term_counts(pieces)
    lengths = np.array(list(map(len, pieces)))[owners]
    weights = rarity[terms] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths / mean_length))
    starts = _run_starts(terms)
    return Postings(terms[starts], np.append(starts, len(terms)), owners, weights.astype(np.float32))


def score(seeds: Postings, n_seeds: int, pieces: Postings, n_pieces: int) -> np.ndarray:
    """BM25 of every piece for all terms of every seed."""
    _, one, two = np.intersect1d(seeds.terms, pieces.terms, assume_unique=True, return_indices=True)
    dense = np.diff(seeds.starts)[one].astype(np.int64) * np.diff(pieces.starts)[two] > _DENSE * n_seeds * n_pieces
    scores = (seeds.table(one[dense], n_seeds) > 0).astype(np.float32).T @ pieces.table(two[dense], n_pieces)
    for i, j in zip(one[~dense].tolist(), two[~dense].tolist()):
        a, b = slice(seeds.starts[i], seeds.starts[i + 1]), slice(pieces.starts[j], pieces.starts[j + 1])
        scores[seeds.owners[a, None], pieces.owners[b]] += pieces.weights[b]
    return scores


def _best_first(scores: np.ndarray) -> Iterator[int]:
    """Places by falling score, sorted only as far as they are asked for; ties go to the smaller place."""
    n, done = 16, 0
    while done < len(scores):
        n = min(len(scores), 8 * n)
        bar = np.partition(scores, len(scores) - n)[len(scores) - n]
        near = np.flatnonzero(scores >= bar)
        order = near[np.argsort(-scores[near], kind="stable")]
        yield from order[done:].tolist()
        done = len(order)


def fill_windows(index: Postings, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that fill the window, until the unused tokens cannot fill another.

    The longest unused pieces are the seeds.  Each takes its best-scoring unused
    neighbours until its window is full; the last is cut, and its rest stays unused.
    """
    left = lengths.astype(np.int64)
    total = int(left.sum())
    while total >= window:
        unused = np.flatnonzero(left)
        longest = np.argsort(-left[unused], kind="stable")
        places = np.sort(longest[:_BLOCK_SEEDS])
        others = left[unused[longest[_BLOCK_SEEDS]]] if len(longest) > _BLOCK_SEEDS else 1
        is_seed = np.zeros(len(lengths), bool)
        is_seed[unused[places]] = True
        scores = score(index.only(is_seed), len(places), index.only(left > 0), len(unused))
        while total >= window:
            row = int(left[unused[places]].argmax())
            if left[unused[places[row]]] < others:
                break
            offset = 0
            sequence = []
            scores[row, left[unused] == 0] = -1
            scores[row, places[row]] = np.inf
            for piece in map(unused.item, _best_first(scores[row])):
                length = min(window - offset, int(left[piece]))
                sequence.append((piece, int(lengths[piece] - left[piece]), length))
                left[piece] -= length
                offset += length
                if offset == window:
                    break
            total -= window
            yield sequence


class ContentOrder:
    """Numbers for pieces, close together for pieces with similar terms.

    Centres fitted on a bounded ``sample`` come first, like ones side by side; then
    two terms chosen alike in every piece, which bring copies together.
    """

    def __init__(self, sample: list[np.ndarray], rarity: np.ndarray):
        terms = [np.unique(piece) for piece in sample]
        known = np.unique(np.concatenate(terms))
        rows = np.zeros((len(sample), len(known)), np.float32)
        for row, own in zip(rows, terms):
            row[np.searchsorted(known, own)] = rarity[own]
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        centres = rows[:_CENTRES]
        for _ in range(_ROUNDS):
            nearest = (rows @ centres.T).argmax(axis=1)
            sums = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else centre for i, centre in enumerate(centres)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        likeness, chain = centres @ centres.T, [0]
        while len(chain) < len(centres):
            likeness[:, chain[-1]] = -1
            chain.append(int(likeness[chain[-1]].argmax()))
        self.row_of = np.zeros(VOCABULARY, np.int32)
        self.row_of[known] = np.arange(1, len(known) + 1)
        self.profiles = np.vstack([np.zeros(len(chain), np.float32), (centres[chain] * rarity[known]).T])

    def place(self, piece: np.ndarray) -> int:
        terms = np.sort(piece)
        terms = terms[_run_starts(terms)]
        centre = int(self.profiles[self.row_of[terms]].sum(axis=0).argmax())
        mixed = [int((terms * np.uint16(factor)).min()) for factor in (40_503, 27_941)]
        return centre << 32 | mixed[0] << 16 | mixed[1]
