"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in lower-cased UTF-8 bytes."""
    letters = ~_SPACES[text]
    starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.flatnonzero(letters)
    first = np.searchsorted(place, starts)
    lengths = np.diff(np.append(first, len(place)))
    powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(lengths.max() - 1, _STEP))))
    within = np.arange(len(place)) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(_BYTE_CODES[text[place]] * powers[within], first)), starts


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Only A-Z are lower-cased; words are divided by ASCII white space.  A text
    with fewer than ``width`` words has its whole sequence as its one shingle, a
    text without words none.
    """
    joined = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    words, starts = _word_hashes(joined)
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        shingles = shingles * _STEP + words[i : i + len(shingles)]
    shingles = mixed(shingles)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(shingles[start : end - width + 1]))
        else:
            whole = end - start
            for word in words[start:end].tolist():
                whole = (whole * int(_STEP) + word) % (1 << 64)
            sets.append(mixed(np.array([whole] if end > start else [], np.uint64)))
    return sets
