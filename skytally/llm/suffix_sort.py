"""Deep-shallow sorting of fixed-length byte strings, such as the heads of suffixes."""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow phase sorts by, eight at a time.
SHALLOW_BYTES = 24


class BlindTrie:
    """Orders strings with a long common prefix by the few bytes where they part.

    Inner nodes hold a depth and a branch per byte found there.  A new string
    first follows the branches without looking at the bytes between, and is then
    compared once with the string at the leaf.
    """

    def __init__(self):
        self.root: list | None = None  # leaf: [None, string, items]; inner: [depth, branches]

    def insert(self, string: bytes, item: int) -> None:
        if self.root is None:
            self.root = [None, string, [item]]
            return
        node = self.root
        while node[0] is not None:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[1]
        if other == string:
            node[2].append(item)
            return
        parting = (len(string) * 8 - (int.from_bytes(string) ^ int.from_bytes(other)).bit_length()) // 8
        above, node = None, self.root
        while node[0] is not None and node[0] < parting:
            above, node = node, node[1][string[node[0]]]
        leaf = [None, string, [item]]
        if node[0] == parting:
            node[1][string[parting]] = leaf
            return
        inner = [parting, {other[parting]: node, string[parting]: leaf}]
        if above is None:
            self.root = inner
        else:
            above[1][string[above[0]]] = inner

    def groups(self) -> list[list[int]]:
        """The items of equal strings together, in the order of the strings."""
        found, stack = [], [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if node[0] is None:
                found.append(node[2])
            else:
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        return found


def deep_shallow_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of a byte matrix, and for each place whether a new string begins there.

    The shallow phase is a multikey sort whose characters are eight bytes: only
    rows that tie so far are sorted by the next character.  Rows that still tie
    after 24 bytes share a long prefix.  Where such a group is not one string
    repeated, a blind trie orders it.
    """
    n, width = strings.shape
    padded = np.zeros((n, -(-max(width, SHALLOW_BYTES) // 8) * 8), np.uint8)
    padded[:, :width] = strings
    characters = padded.view(">u8").astype(np.uint64)
    order, begins = np.arange(n), np.zeros(n, bool)
    begins[:1] = True
    for depth in range(SHALLOW_BYTES // 8):
        tied = _tied(begins)
        if not len(tied):
            return order, begins
        rows, group = order[tied], np.cumsum(begins)[tied]
        key = characters[rows, depth]
        sort = np.lexsort((key, group))
        order[tied], key = rows[sort], key[sort]
        begins[tied[1:]] |= key[1:] != key[:-1]
    _order_deep(strings, characters[:, SHALLOW_BYTES // 8 :], order, begins)
    return order, begins


def _tied(begins: np.ndarray) -> np.ndarray:
    """Places in groups of more than one row."""
    return np.flatnonzero(~(begins & np.append(begins[1:], True)))


def _order_deep(strings: np.ndarray, rest: np.ndarray, order: np.ndarray, begins: np.ndarray) -> None:
    tied = _tied(begins)
    if not len(tied) or not rest.shape[1]:
        return
    differs = ~begins[tied] & (rest[order[tied]] != rest[order[tied - 1]]).any(axis=1)
    starts = np.flatnonzero(begins)
    for group in np.unique(np.searchsorted(starts, tied[differs], side="right") - 1).tolist():
        start, end = int(starts[group]), int(starts[group + 1]) if group + 1 < len(starts) else len(order)
        trie = BlindTrie()
        for row in order[start:end].tolist():
            trie.insert(strings[row, SHALLOW_BYTES:].tobytes(), row)
        groups = trie.groups()
        order[start:end] = [row for rows in groups for row in rows]
        begins[start + np.cumsum([len(rows) for rows in groups[:-1]], dtype=np.int64)] = True
