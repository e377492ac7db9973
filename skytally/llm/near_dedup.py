"""Near duplicates: SuperMinHash bands find candidates, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.grouping import linked_groups
from skytally.llm.shingles import mixed, shingle_sets
from skytally.llm.staging import record_batch, small_slices, stored, text_bytes, without_rejected
from skytally.llm.super_min_hash import SLOTS, signatures

#: Slots of a band. Texts of similarity 0.75 miss all 32 bands once in 200,000 times.
_BAND_SLOTS = 4
#: Standard deviations that a linked pair's signatures may fall short by. Texts of similarity 0.75 do so once in two million times.
_SLACK = 5
_TILE = 1_000
_TEXT_SLICE, _SETS_SLICE = 1 << 20, 4 << 20

_SIGNED = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"
_SIGNED_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_high", pa.int64()), ("set_low", pa.int64()), ("bands", pa.list_(pa.int64()))])
_SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])
_PAIRS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's signature, and two sums that identify its set."""
    for batch in small_slices(batches, "text", _TEXT_SLICE):
        sets = shingle_sets(text_bytes(batch.column("text")))
        bands = signatures(sets).view(np.int64)
        sums = [[int(mixed(s ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for seed in (0x5DEECE66D, 0x2545F491)]
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.reshape(-1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(s, pa.int64()) for s in sums), lists], schema=_SIGNED_ARROW)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text", _TEXT_SLICE):
        sets = shingle_sets(text_bytes(batch.column("text")))
        yield record_batch(_SETS_ARROW, [batch.column("doc_id"), [s.tobytes() for s in sets]])


def _agreement(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signatures as a row of 16-bit values each."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()
    return flat.reshape(len(column), -1).view(np.uint16)


def _similar(one: bytes, two: bytes, percent: int) -> bool:
    """Whether two full sets of shingle hashes reach the similarity."""
    one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    both = np.sort(np.concatenate((one, two)), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "one", _SETS_SLICE):
            keep = [_similar(one, two, percent) for one, two in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(name)) for k, name in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(confirm, "a long, b long")


def _alike(pairs: DataFrame, signed: DataFrame, least: int) -> DataFrame:
    """The pairs whose signatures agree in at least ``least`` slots."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                same = (_agreement(batch.column("one")) == _agreement(batch.column("two"))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(same >= least))

    one, two = (signed.select(F.col("doc_id").alias(k), F.col("bands").alias(name)) for k, name in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(compare, "a long, b long")


def _tiles(places: DataFrame, labels: DataFrame, signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Buckets that still hold several groups, cut into tiles of at most about 1,000 x 1,000 documents.

    In each bucket the documents outside its largest group (``asking``) are to be
    compared with all others.
    """
    rows = places.join(labels, F.col("doc_id") == F.col("node"), "left").select("band", "key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    groups = rows.groupBy("band", "key", "label").agg(F.count("*").alias("n"))
    buckets = groups.groupBy("band", "key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"))
    buckets = buckets.where("main.n < n").select(
        "band", "key", F.col("main.label").alias("main"), F.ceil(F.col("n") / _TILE).alias("across"), F.ceil((F.col("n") - F.col("main.n")) / _TILE).alias("down")
    )
    rows = rows.join(buckets, ["band", "key"])
    slot = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = rows.select("band", "key", slot("across").alias("x"), every("down").alias("y"), F.lit(False).alias("asking"), "doc_id", "label")
    asking = rows.where("label <> main").select("band", "key", every("across").alias("x"), slot("down").alias("y"), F.lit(True).alias("asking"), "doc_id", "label")
    tiles = asked.union(asking).join(signed.select("doc_id", "bands"), "doc_id").join(sets, "doc_id")
    keys = ["band", "key", "x", "y"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).select(F.xxhash64(*keys).alias("tile"), "band", "asking", "doc_id", "label", "bands", "shingles")


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        tile = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column("tile")[0].as_py() != int(tile[start]):
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _links_across_groups(tiles: DataFrame, least: int, percent: int) -> DataFrame:
    """One link from each asking document to each other group of its tile that it is similar to.

    A pair that shares several buckets is compared in the first of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _whole_tiles(batches):
            asking = tile.column("asking").to_numpy(zero_copy_only=False)
            ids, labels, band = tile.column("doc_id").to_numpy(), tile.column("label").to_numpy(), tile.column("band")[0].as_py()
            slots, shingles = _agreement(tile.column("bands")), tile.column("shingles")
            bands = slots.view(np.int64)
            others, links = np.flatnonzero(~asking), []
            for i in np.flatnonzero(asking).tolist():
                rows = others[labels[others] != labels[i]]
                rows = rows[~(bands[rows, :band] == bands[i, :band]).any(axis=1)]
                same = (slots[rows] == slots[i]).sum(axis=1)
                linked: set[int] = set()
                for j in rows[np.argsort(-same, kind="stable")][: np.count_nonzero(same >= least)].tolist():
                    if labels[j] not in linked and _similar(shingles[i].as_py(), shingles[j].as_py(), percent):
                        linked.add(labels[j])
                        links.append((ids[i], ids[j]))
            if links:
                yield record_batch(_PAIRS_ARROW, list(zip(*links)))

    return tiles.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable over links, and the document with that id is kept.  A
    text that is null or has no word is linked with nothing.  Repeated rows get
    the same answer, a row without an id stays by itself, other columns are
    ignored.

    Equal sets count once.  SuperMinHash signatures are cut into 32 bands; texts
    that share a band are candidates.  Every candidate is first compared with the
    best-connected text of its bucket.  Then only texts of different groups in
    one bucket are left to compare, in tiles of bounded size, where the signatures
    leave a link possible (within five standard deviations).  Full sets confirm
    each link, and union-find joins them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed, _SIGNED), "signatures")
    same_set = ["n_shingles", "set_high", "set_low"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    first = stored(linkable.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi").select("doc_id", "bands").dropDuplicates(["doc_id"]), "signatures")

    spots = first.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = spots.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    places = stored(spots.join(shared, ["band", "key"]), "bands")
    weight = places.groupBy("doc_id").agg(F.sum("n").alias("mates"))
    candidates = stored(weight, "candidates")
    sets = stored(texts.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "doc_id long, shingles binary"), "shingles")
    signed_candidates = stored(first.join(candidates, "doc_id", "left_semi"), "signatures")

    share = percent / 100
    least = int(SLOTS * share - _SLACK * np.sqrt(SLOTS * share * (1 - share)))
    centres = places.join(candidates, "doc_id").groupBy("band", "key").agg(F.max(F.struct("mates", (-F.col("doc_id")).alias("id"))).alias("centre"))
    stars = places.join(centres, ["band", "key"]).select("doc_id", (-F.col("centre.id")).alias("centre")).where("doc_id <> centre")
    pairs = stars.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    links = stored(_confirmed(_alike(pairs, signed_candidates, least), sets, percent), "links")
    labels = linked_groups(links)
    more = _links_across_groups(_tiles(places, labels, signed_candidates, sets), least, percent)
    labels = linked_groups(links.union(stored(more, "links")))

    groups = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(*same_set, F.coalesce("label", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", *same_set).join(groups, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The first row of each group of near duplicates, with all its columns."""
    return without_rejected(docs, lambda texts: near_duplicate_groups(texts, percent).where("not kept"), "near-copies")
