"""Removing passages that an earlier document already has, down to the byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.shingles import mixed
from skytally.llm.suffix_sort import deep_shallow_order

#: Bytes of text that one task step holds, and bytes of text for each bucket of anchors.
_BLOCK_BYTES, _BUCKET_BYTES = 2 << 20, 8 << 20
_GRAM = 24
_NO_ID = np.iinfo(np.int64).max
_SLICE = 1 << 18

_REQUESTS = "bucket int, block int, anchors binary, repeated binary"
_ANSWERS = "block int, bucket int, shared binary"
_SEGMENTS = "bucket int, block int, segments binary, owners binary"
_VERDICTS = "block int, bucket int, earlier binary"
_CLEANED = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
_CLEANED_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each place on."""
    step = np.uint64(0x9E3779B97F4A7C15)
    h = mixed(text.astype(np.uint64) + np.uint64(1))
    for width in (1, 2, 4):
        h = h[:-width] * (step ^ np.uint64(width << 7)) + h[width:]
        h ^= h >> np.uint64(29)
    h = (h[:-16] * step + h[8:-8]) * step + h[16:]
    return mixed(h)


@dataclass
class _Runs:
    """Successive places whose ``length``-byte strings have the same anchor, the least hash inside them."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _anchor_runs(text: np.ndarray, length: int) -> _Runs:
    window = length - _GRAM + 1
    parts = []
    for low in range(0, len(text) - length + 1, _SLICE):
        piece = text[low : low + _SLICE + length - 1]
        least = _gram_hashes(piece)
        place, width = np.arange(len(least), dtype=np.int32), 1
        while width < window:
            step = min(width, window - width)
            later = least[step:] < least[:-step]
            place = np.where(later, place[step:], place[:-step])
            least = np.minimum(least[step:], least[:-step])
            width += step
        begins = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        parts.append((begins + low, np.diff(np.append(begins, len(place))), least[begins]))
    if not parts:
        return _Runs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return _Runs(*(np.concatenate(x) for x in zip(*parts)))


class _Block:
    """The documents of a block, its anchor runs, and their distinct anchors."""

    def __init__(self, table: pa.Table, length: int):
        rows = sorted(zip(table["doc_id"].to_pylist(), (t or b"" for t in table["text"].cast(pa.binary()).to_pylist()), strict=True), key=lambda r: (_NO_ID if r[0] is None else r[0], r[1]))
        self.ids, self.texts, self.length = [r[0] for r in rows], [np.frombuffer(r[1], np.uint8) for r in rows], length
        order = [_NO_ID if i is None else i for i in self.ids]
        runs = [_anchor_runs(t, length) for t in self.texts]
        self.offsets = np.cumsum([0, *(len(t) for t in self.texts)])
        self.text = np.concatenate(self.texts) if rows else np.zeros(0, np.uint8)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        self.start = join([r.start + o for r, o in zip(runs, self.offsets)], np.int64)
        self.count = join([r.count for r in runs], np.int64)
        self.owner = np.repeat(np.array(order, np.int64), [len(r.start) for r in runs])
        self.anchors, self.anchor_of = np.unique(mixed(join([r.anchor for r in runs], np.uint64)), return_inverse=True)

    def repeated(self) -> np.ndarray:
        """Whether each anchor is in several documents of the block."""
        low, high = np.full(len(self.anchors), _NO_ID), np.full(len(self.anchors), np.iinfo(np.int64).min)
        np.minimum.at(low, self.anchor_of, self.owner)
        np.maximum.at(high, self.anchor_of, self.owner)
        return low < high

    def keep_shared(self, shared: np.ndarray) -> None:
        """Drop runs whose anchor no other document has; find the distinct segments of the rest.

        A segment is the text that a run's strings cover, with its string count.
        """
        keep = shared[self.anchor_of]
        self.start, self.count, self.owner = self.start[keep], self.count[keep], self.owner[keep]
        anchors = self.anchors[self.anchor_of[keep]]
        width = 2 * self.length - _GRAM
        text = np.append(self.text, np.zeros(width, np.uint8))
        rows = np.zeros((len(self.start), 9 + width), np.uint8)
        rows[:, :8] = anchors.astype(">u8").view(np.uint8).reshape(-1, 8)
        rows[:, 8] = self.count
        rows[:, 9:] = np.lib.stride_tricks.sliding_window_view(text, width)[self.start] if len(rows) else 0
        rows[:, 9:][np.arange(width) >= (self.count + self.length - 1)[:, None]] = 0
        distinct, self.segment_of = _distinct_rows(rows)
        self.segment_anchors = distinct[:, :8].copy().view(">u8").reshape(-1).astype(np.uint64)
        self.segments = distinct[:, 8:]
        self.owners = np.full(len(distinct), _NO_ID)
        np.minimum.at(self.owners, self.segment_of, self.owner)


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and where each row went."""
    if not len(rows):
        return rows, np.zeros(0, np.int64)
    _, first, place = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").reshape(-1), return_index=True, return_inverse=True)
    return rows[first], place


def _by_bucket(anchors: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Bucket, start and end of each part of sorted anchors; the leading bits are the bucket."""
    bucket = (anchors >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(anchors), np.int64)
    cuts = np.concatenate((np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)])).tolist()
    return [(int(bucket[a]), a, b) for a, b in zip(cuts, cuts[1:])]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, columns, strict=True)})


def _concatenated(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Every row's packed numbers, and the bounds of the rows."""
    parts = [np.frombuffer(value, kind) for value in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *(len(p) for p in parts)])


def _joined(answers: pa.Table, column: str) -> bytes:
    return b"".join(answers.sort_by("bucket")[column].to_pylist())


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, spans, kept``.

    A byte goes when a ``length``-byte string that covers it also starts in a
    document with a smaller id; strings are judged on the input and never cross
    documents.  ``spans`` are the removed runs (``start``, ``end`` in bytes),
    ``kept`` the other bytes.  A null text is empty.  A null id counts as larger
    than all others, and rows with equal ids never remove from each other.
    Other columns are ignored.

    Equal strings have the same anchor, the 24 bytes in them with the least hash,
    at the same place, so each anchor stands for a run of strings.  First only
    anchors are exchanged, to find those in several documents; then the text
    around these, once per block of documents.  There a suffix sort orders all
    strings and finds the smallest id of each.  Blocks and buckets of anchors
    have a fixed size, and a common passage counts once per block.
    """
    if not _GRAM < length <= _GRAM + 31:
        raise ValueError(f"length must be between {_GRAM + 1} and {_GRAM + 31}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, bits = n_bytes // _BLOCK_BYTES + 1, (n_bytes // _BUCKET_BYTES).bit_length()
    blocks = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"), "doc_id", "text").groupBy("block")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = _Block(table, length)
        low, repeated = block.anchors.view(np.uint8).reshape(-1, 8)[:, :6], block.repeated()
        return _table(_REQUESTS, [(bucket, key[0].as_py(), low[a:b].tobytes(), np.packbits(repeated[a:b]).tobytes()) for bucket, a, b in _by_bucket(block.anchors, bits)])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, bounds = _concatenated(table["anchors"], np.uint8)
        anchors = np.zeros((len(low) // 6, 8), np.uint8)
        anchors[:, :6] = low.reshape(-1, 6)
        bounds = bounds // 6
        known = np.concatenate([np.unpackbits(np.frombuffer(r, np.uint8), count=n) for r, n in zip(table["repeated"].to_pylist(), np.diff(bounds).tolist(), strict=True)])
        _, place, count = np.unique(anchors.view(np.uint64).reshape(-1), return_inverse=True, return_counts=True)
        count[place[known == 1]] = 2
        shared = (count > 1)[place].astype(np.uint8)
        return _table(_ANSWERS, [(block, key[0].as_py(), shared[a:b].tobytes()) for block, a, b in zip(table["block"].to_pylist(), bounds, bounds[1:])])

    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length)
        block.keep_shared(np.frombuffer(_joined(answers, "shared"), np.uint8) == 1)
        return _table(_SEGMENTS, [(bucket, key[0].as_py(), block.segments[a:b].tobytes(), block.owners[a:b].tobytes()) for bucket, a, b in _by_bucket(block.segment_anchors, bits)])

    def judge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        owners, bounds = _concatenated(table["owners"], np.int64)
        segments = _concatenated(table["segments"], np.uint8)[0].reshape(len(owners), -1)
        earlier = _earlier_strings(segments, owners, length)
        return _table(_VERDICTS, [(block, key[0].as_py(), earlier[a:b].tobytes()) for block, a, b in zip(table["block"].to_pylist(), bounds, bounds[1:])])

    def clean(key: tuple[pa.Scalar, ...], table: pa.Table, both: pa.Table) -> pa.Table:
        block = _Block(table, length)
        block.keep_shared(np.frombuffer(_joined(both.filter(both["shared"].is_valid()), "shared"), np.uint8) == 1)
        earlier = np.frombuffer(_joined(both.filter(both["earlier"].is_valid()), "earlier"), np.uint32)
        return _cleaned(block, earlier)

    requests = blocks.applyInArrow(ask, _REQUESTS)
    answers = requests.groupBy("bucket").applyInArrow(answer, _ANSWERS)
    segments = blocks.cogroup(answers.groupBy("block")).applyInArrow(send, _SEGMENTS)
    verdicts = segments.groupBy("bucket").applyInArrow(judge, _VERDICTS)
    both = answers.withColumn("earlier", F.lit(None).cast("binary")).unionByName(verdicts.withColumn("shared", F.lit(None).cast("binary")))
    return blocks.cogroup(both.groupBy("block")).applyInArrow(clean, _CLEANED)


def _earlier_strings(segments: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each segment a bit per string in it: set where a smaller id than the segment's own has the string."""
    distinct, place = _distinct_rows(segments)
    least = np.full(len(distinct), _NO_ID)
    np.minimum.at(least, place, owners)
    counts = distinct[:, 0].astype(np.int64)
    segment = np.repeat(np.arange(len(distinct)), counts)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = np.lib.stride_tricks.sliding_window_view(distinct[:, 1:], length, axis=1)[segment, offset]
    order, begins = deep_shallow_order(strings)
    first = np.minimum.reduceat(least[segment[order]], np.flatnonzero(begins)) if len(order) else least
    owner_of = np.full((len(distinct), 32), _NO_ID)
    owner_of[segment[order], offset[order]] = first[np.cumsum(begins) - 1]
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    earlier = np.empty(len(segments), np.uint32)
    for low in range(0, len(segments), _SLICE):
        part = slice(low, low + _SLICE)
        earlier[part] = (owner_of[place[part]] < owners[part, None]) @ bits
    return earlier


def _cleaned(block: _Block, earlier: np.ndarray) -> pa.Table:
    """Mark the repeated strings of every document and cut out the bytes that they cover."""
    everywhere = block.owner > block.owners[block.segment_of]
    bits = np.where(everywhere, np.uint32(0xFFFFFFFF), earlier[block.segment_of])
    run = np.repeat(np.arange(len(bits)), block.count)
    within = np.arange(len(run)) - np.repeat(np.cumsum(block.count) - block.count, block.count)
    starts = (block.start[run] + within)[(bits[run] >> within.astype(np.uint32)) & 1 == 1]
    change = np.zeros(len(block.text) + 1, np.int32)
    change[starts] += 1
    change[starts + block.length] -= 1
    covered = np.cumsum(change[:-1]) > 0
    rows = []
    for doc_id, text, start in zip(block.ids, block.texts, block.offsets.tolist()):
        gone = covered[start : start + len(text)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).tolist()
        rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], text[~gone].tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _CLEANED_ARROW, strict=True)], schema=_CLEANED_ARROW)
