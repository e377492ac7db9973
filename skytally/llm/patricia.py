"""A compressed radix trie over byte strings that can spill whole subtrees."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator


class _Node:
    __slots__ = ("edges", "value")

    def __init__(self, value=None):
        self.edges: dict[int, tuple[bytes, _Node | _Spilled]] = {}
        self.value = value


class _Spilled:
    """A subtree on disk: the remaining bytes and value of every key below it."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()

    def add(self, rest: bytes, value) -> None:
        pickle.dump((rest, value), self.file, pickle.HIGHEST_PROTOCOL)

    def entries(self) -> Iterator[tuple[bytes, object]]:
        self.file.seek(0)
        while True:
            try:
                yield pickle.load(self.file)
            except EOFError:
                self.file.close()
                return


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Maps byte strings to values; equal keys are merged by ``merge(old, new)``.

    Once the labels hold more than ``memory_limit`` bytes, the heaviest subtree
    below the first branching moves to a temporary file.  ``values`` rebuilds
    each such subtree on its own, so memory stays bounded.
    """

    def __init__(self, merge: Callable, memory_limit: int = 128 << 20):
        self.merge, self.memory_limit = merge, memory_limit
        self.root, self.held = _Node(), 0

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            edge = node.edges.get(key[at])
            if edge is None:
                node.edges[key[at]] = (key[at:], _Node(value))
                self.held += len(key) - at + 200
                if self.held > self.memory_limit:
                    self._spill()
                return
            label, child = edge
            if not key.startswith(label, at):
                cut = shared_prefix(label, key[at : at + len(label)])
                middle = _Node()
                middle.edges[label[cut]] = (label[cut:], child)
                node.edges[key[at]] = (label[:cut], middle)
                label, child = label[:cut], middle
            at += len(label)
            if isinstance(child, _Spilled):
                child.add(key[at:], value)
                return
            node = child
        node.value = value if node.value is None else self.merge(node.value, value)

    def values(self) -> Iterator:
        """The merged value of every distinct key."""
        stack: list[_Node | _Spilled] = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, _Spilled):
                part = PatriciaTrie(self.merge, self.memory_limit)
                for rest, value in node.entries():
                    part.insert(rest, value)
                yield from part.values()
                continue
            if node.value is not None:
                yield node.value
            stack.extend(child for _, child in node.edges.values())

    def _spill(self) -> None:
        node = self.root
        while len(node.edges) == 1:
            (_, child), = node.edges.values()
            if isinstance(child, _Spilled):
                return
            node = child
        weights = {first: _held(label, child) for first, (label, child) in node.edges.items() if not isinstance(child, _Spilled)}
        if not weights:
            return
        first = max(weights, key=weights.get)
        label, child = node.edges[first]
        spilled = _Spilled()
        for rest, value in _walk(child, label[1:]):
            spilled.add(rest, value)
        node.edges[first] = (label[:1], spilled)
        self.held = max(0, self.held - weights[first])


def _held(label: bytes, top: _Node) -> int:
    """Bytes that an edge and what is below it take up in memory; spilled parts take none."""
    total, stack = 0, [(label, top)]
    while stack:
        label, node = stack.pop()
        total += len(label) + 200
        if not isinstance(node, _Spilled):
            stack.extend(node.edges.values())
    return total


def _walk(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, object]]:
    """Each key below ``top`` that is in memory or on disk, with its value."""
    stack: list[tuple[_Node | _Spilled, bytes]] = [(top, prefix)]
    while stack:
        node, key = stack.pop()
        if isinstance(node, _Spilled):
            yield from ((key + rest, value) for rest, value in node.entries())
            continue
        if node.value is not None:
            yield key, node.value
        stack.extend((child, key + label) for label, child in node.edges.values())
