"""Packing documents into training sequences beside their lexical neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.byte_pairs import load_encoding
from skytally.llm.lexical_index import VOCABULARY, ContentOrder, fill_windows, index_pieces, term_counts
from skytally.llm.staging import record_batch, small_slices, stored

#: Follows every document's tokens.
END_OF_DOCUMENT = 0
#: About so many remainders are read to learn the order of contents, however many there are.
_SAMPLE = 1_024

_PIECES_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
_PLACED_ARROW = pa.schema([*list(_PIECES_ARROW), ("piece", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_PLACED = f"{_PIECES}, piece long, sequence_id long, offset long"
_PACKED = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def _tokenised(texts: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """Whole windows of each document, and its remainder, which alone keeps its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in small_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoding.encode_ordinary(text or "")
                ids.append(END_OF_DOCUMENT)
                ids = np.array(ids, np.uint16)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), _checksum(piece), len(ids), None if len(piece) == window else piece.tobytes()))
            yield record_batch(_PIECES_ARROW, list(zip(*rows)) or [[]] * 6)

    return texts.mapInArrow(cut, _PIECES)


def _document_frequencies(pieces: DataFrame) -> np.ndarray:
    """How many remainders of the whole corpus hold each token of the vocabulary."""
    schema = pa.schema([("token", pa.int32()), ("pieces", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY, np.int64)
        for batch in small_slices(batches, "ids", 1 << 20):
            terms, _, _ = term_counts([np.frombuffer(ids, np.uint16) for ids in batch.column("ids").to_pylist()])
            total += np.bincount(terms, minlength=VOCABULARY)
        used = np.flatnonzero(total)
        yield record_batch(schema, [used.astype(np.int32), total[used]])

    rows = pieces.where("ids is not null").select("ids").mapInArrow(count, "token int, pieces long")
    table = rows.groupBy("token").agg(F.sum("pieces").alias("pieces")).toArrow()
    total = np.zeros(VOCABULARY, np.int64)
    total[table["token"].to_numpy()] = table["pieces"].to_numpy()
    return total


def _in_content_order(pieces: DataFrame, rarity: np.ndarray, group: int, n_pieces: int) -> DataFrame:
    """The pieces in partitions of about ``group`` with similar terms."""
    sampled = pieces.where(F.pmod(F.xxhash64("piece"), F.lit(n_pieces)) < _SAMPLE).select("ids")
    sample = [np.frombuffer(row.ids, np.uint16) for row in sampled.collect()]
    order = pieces.sparkSession.sparkContext.broadcast(ContentOrder(sample, rarity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [order.value.place(np.frombuffer(ids, np.uint16)) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("place", pa.array(places, pa.int64()))

    columns = "doc_id long, start long, doc_tokens long, ids binary, piece long"
    placed = pieces.select("doc_id", "start", "doc_tokens", "ids", "piece").mapInArrow(place, f"{columns}, place long")
    return stored(placed, "ordered-pieces").repartitionByRange(-(-n_pieces // group), "place", "piece")


def _gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) + len(batch) > most:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _filled(pieces: DataFrame, rarity: np.ndarray, mean_length: float, window: int, group: int, last: bool) -> DataFrame:
    """The pieces of each partition in full sequences; the rest keeps its ids, or is the ``last`` sequence."""
    rarity_of = pieces.sparkSession.sparkContext.broadcast(rarity)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, 2 * group):
            table = table.sort_by("piece")
            doc_ids, starts, totals, numbers = (table[name].to_pylist() for name in ("doc_id", "start", "doc_tokens", "piece"))
            ids = [np.frombuffer(value, np.uint16) for value in table["ids"].to_pylist()]
            lengths, used = np.array(list(map(len, ids))), np.zeros(len(ids), np.int64)

            def row(piece: int, skipped: int, taken: int, sequence: int | None, offset: int | None) -> tuple:
                part = ids[piece][skipped : skipped + taken]
                kept = part.tobytes() if sequence is None else None
                return doc_ids[piece], starts[piece] + skipped, taken, _checksum(part), totals[piece], kept, numbers[piece], sequence, offset

            rows = []
            for sequence in fill_windows(index_pieces(ids, rarity_of.value, mean_length), lengths, window):
                offset = 0
                for piece, skipped, taken in sequence:
                    rows.append(row(piece, skipped, taken, numbers[sequence[0][0]], offset))
                    used[piece] += taken
                    offset += taken
            rest, offset = np.flatnonzero(used < lengths).tolist(), 0
            for piece in rest:
                taken = int(lengths[piece] - used[piece])
                rows.append(row(piece, int(used[piece]), taken, *((numbers[rest[0]], offset) if last else (None, None))))
                offset += taken
            yield record_batch(_PLACED_ARROW, list(zip(*rows)))

    return pieces.select("doc_id", "start", "doc_tokens", "ids", "piece").mapInArrow(fill, _PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, group: int = 8_192) -> DataFrame:
    """Every token of every document in sequences of ``window`` tokens.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  A document is the ids of its text in the byte-level
    BPE file ``tokenizer``, then id 0; a null text is empty.  Repeated rows are
    packed as documents of their own; other columns are ignored.

    Whole windows of long documents are sequences by themselves.  The remainders
    are ordered by content and cut into groups of about ``group``.  In each, an
    inverted index gives every seed its unused neighbours by BM25 over all terms
    (see ``fill_windows``), so the work grows in step with the input, and
    neighbours in other groups are not found.  What cannot fill a window in its
    group is packed again with the rests of the others.  Only one sequence is
    shorter than the window.
    """
    tokenised = _tokenised(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), tokenizer, window)
    pieces = stored(tokenised.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    rest = pieces.where("ids is not null")
    n_pieces, n_tokens = rest.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = _document_frequencies(pieces)
    rarity = np.log1p((n_pieces - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    mean_length = max(1.0, n_tokens / max(1, n_pieces))
    packed = [pieces.where("ids is null").withColumns({"sequence_id": F.col("piece"), "offset": F.lit(0).cast("long")})]
    while n_pieces > group:
        filled = stored(_filled(_in_content_order(rest, rarity, group, n_pieces), rarity, mean_length, window, group, last=False), "sequences")
        packed.append(filled.where("ids is null"))
        rest = filled.where("ids is not null")
        n_pieces = rest.count()
    packed.append(_filled(rest.coalesce(1), rarity, mean_length, window, group, last=True))
    return reduce(DataFrame.union, [part.select(*_PACKED) for part in packed])
