"""Exact duplicates, decided on whole byte strings in compressed radix tries."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.patricia import PatriciaTrie
from skytally.llm.staging import record_batch, small_slices, text_bytes, without_rejected

_KEYS = "doc_id long, n_bytes long, text_sha256 string"
_PARTS = "n_bytes long, content_hash long, digest binary, text binary, doc_id long, copies long"
_OWNERS = "n_bytes long, text_sha256 string, keep_id long, group_size long"
_PARTS_ARROW = pa.schema([("n_bytes", pa.int64()), ("content_hash", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("doc_id", pa.int64()), ("copies", pa.int64())])
_OWNERS_ARROW = pa.schema([("n_bytes", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
_KEYS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("text_sha256", pa.string())])


def _better(a: int | None, b: int | None, largest: bool) -> int | None:
    if a is None or b is None:
        return b if a is None else a
    return max(a, b) if largest else min(a, b)


def _text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        texts = [text.lower() for text in text_bytes(batch.column("text"))]
        yield record_batch(_KEYS_ARROW, [batch.column("doc_id"), [len(t) for t in texts], [sha256(t).hexdigest() for t in texts]])


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Two texts are equal when their bytes agree after lower-casing A-Z.  Of equal
    texts the row with the ``keep`` ("smallest" or "largest") id stays.  A null
    text counts as empty.  Rows that repeat an id together with its text all get
    the same answer; a null id stays only where its whole group has none.  An
    empty table gives an empty result; other columns are ignored.

    Each task sends a text once, however many copies it has, to the partition of
    its length and content hash.  There full byte strings go into a radix trie
    whose terminals hold the owner and the count.  Only digests and owners are
    joined back to the documents.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text of the task with its first copy; further copies as counts without text."""
        more: dict[bytes, list] = {}
        for batch in small_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True):
                text = text.lower()
                digest = sha256(text).digest()
                if (seen := more.get(digest)) is not None:
                    seen[1], seen[2] = _better(seen[1], doc_id, largest), seen[2] + 1
                    continue
                more[digest] = [len(text), None, 0]
                rows.append((len(text), int.from_bytes(digest[:8], "big", signed=True), digest, text, doc_id, 1))
            yield record_batch(_PARTS_ARROW, list(zip(*rows)) or [[]] * 6)
        rest = [(n, int.from_bytes(d[:8], "big", signed=True), d, None, doc_id, copies) for d, (n, doc_id, copies) in more.items() if copies]
        yield record_batch(_PARTS_ARROW, list(zip(*rest)) or [[]] * 6)

    def merge(old: tuple, new: tuple) -> tuple:
        return old[0], old[1], _better(old[2], new[2], largest), old[3] + new[3]

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, more = PatriciaTrie(merge), {}
        for batch in small_slices(batches):
            for n_bytes, _, digest, text, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = (n_bytes, digest, doc_id, copies)
                if text is not None:
                    trie.insert(text, value)
                else:
                    more[digest] = merge(more[digest], value) if digest in more else value
        rows = []
        for value in trie.values():
            n_bytes, digest, keep_id, size = merge(value, more[value[1]]) if value[1] in more else value
            rows.append((n_bytes, digest.hex(), keep_id, size))
            if len(rows) == 10_000:
                yield record_batch(_OWNERS_ARROW, list(zip(*rows)))
                rows = []
        if rows:
            yield record_batch(_OWNERS_ARROW, list(zip(*rows)))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = texts.mapInArrow(first_copies, _PARTS).repartition("n_bytes", "content_hash")
    owner = parts.mapInArrow(owners, _OWNERS)
    keys = texts.mapInArrow(_text_keys, _KEYS)
    return keys.join(owner, ["n_bytes", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The first row of each text, with all its columns."""
    return without_rejected(docs, lambda texts: exact_groups(texts).where("not kept"), "exact-copies")
