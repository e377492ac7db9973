"""SuperMinHash signatures: one correlated draw of all slots for each element."""

from __future__ import annotations

import numpy as np

from skytally.llm.shingles import mixed

SLOTS = 128
_AT_ONCE = 1 << 16


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit signature values per set; sets agree in a share of slots near their similarity.

    Each element deals its ranks 0, 1, 2, ... to the slots by a random
    permutation and adds a random fraction; a slot keeps the smallest value.  As
    rank j only reaches slots without a smaller rank, a set stops at the first
    rank by which all its slots are filled.  An empty set has a row of zeros.
    """
    lowest = np.full((len(sets), SLOTS), np.inf, np.float32)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    elements = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    start = 0
    while start < len(elements):
        # Whole sets up to the limit; a larger set goes in parts, whose minima combine.
        end = int(ends[np.searchsorted(ends, start + _AT_ONCE, side="right") - 1]) if ends[np.searchsorted(ends, start, side="right")] <= start + _AT_ONCE else start + _AT_ONCE
        first, last = owners[start], owners[end - 1] + 1
        _deal(elements[start:end], owners[start:end] - first, part := np.full((last - first, SLOTS), np.inf, np.float32))
        np.minimum(lowest[first:last], part, out=lowest[first:last])
        start = end
    bits = mixed(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    bits[sizes == 0] = 0
    return bits.astype(np.uint16)


def _deal(elements: np.ndarray, owners: np.ndarray, lowest: np.ndarray) -> None:
    flat = lowest.reshape(-1)
    order = np.broadcast_to(np.arange(SLOTS, dtype=np.uint8), (len(elements), SLOTS)).copy()
    for rank in range(SLOTS):
        draw = mixed(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        rows = np.arange(len(elements))
        # The next entry of a Fisher-Yates shuffle of each element's slots.
        other = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, other]
        order[rows, other] = order[:, rank]
        target = owners * SLOTS + slot
        open_ = flat[target] >= rank
        fraction = ((draw >> np.uint64(32)).astype(np.float64) / (1 << 32)).astype(np.float32)
        np.minimum.at(flat, target[open_], np.float32(rank) + np.minimum(fraction[open_], np.float32(0.9999)))
        unfinished = (lowest >= rank + 1).any(axis=1)[owners]
        if not unfinished.all():
            elements, owners, order = elements[unfinished], owners[unfinished], order[unfinished]
            if not len(elements):
                return
