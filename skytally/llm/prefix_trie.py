"""A trie of conversations that begin alike, built from composable fingerprints.

The fingerprint of a run of turns is a polynomial in a fixed base whose
coefficients are the turns' digests.  Those of two runs combine to that of the
runs joined, so a conversation that takes its beginning from another one gets
its fingerprints from the two originals; its text is never put together.
All turns stand in one global order with running totals, and the fingerprint
of any run is the difference of two totals, shifted.  That way no conversation,
however long, has to be in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, small_slices, stored
from skytally.operators.ranking import with_row_number

_PRIME = (1 << 127) - 1
#: Joins and sums along a conversation are split after so many turns.
_BLOCK = 4_096
#: Conversation ids that share all but so many low bits are listed together.
_LISTED_BITS = 16
#: Nodes with at least one in so many of all rows are broadcast, so there are no more than that.
_CROWDED = 10_000

_NODE = ["depth", "high", "low"]
_TOTALS_ARROW = pa.schema([("conv_id", pa.int64()), ("ref", pa.int64()), ("n_chars", pa.int64()), ("part", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])
_TOTALS = "conv_id long, ref long, n_chars long, part int, before binary, after binary"
_SPLICED_ARROW = pa.schema([("conv_id", pa.int64()), ("scale", pa.binary()), ("shift", pa.binary()), ("heads", pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64()), ("ref", pa.int64()), ("n_chars", pa.int64())])))])
_SPLICED = "conv_id long, scale binary, shift binary, heads array<struct<high: long, low: long, ref: long, n_chars: long>>"
_PATHS_ARROW = pa.schema([(name, pa.int64()) for name in ("conv_id", "depth", "high", "low", "parent_high", "parent_low", "ref", "n_chars")])
_PATHS = "conv_id long, depth long, high long, low long, parent_high long, parent_low long, ref long, n_chars long"


def _pack(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _unpack(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def _halves(value: int) -> tuple[int, int]:
    return value >> 64, (value & (1 << 64) - 1) - (1 << 63)


def _running_totals(turns: DataFrame, base: int) -> tuple[DataFrame, dict[int, int]]:
    """Every turn with the totals before and after it within its partition, and the total before each partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = power = 0
        for batch in small_slices(batches):
            rows = []
            for conv_id, ref, part, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "ref", "part", "role", "text")), strict=True):
                power = power * base % _PRIME if power else pow(base, ref, _PRIME)
                digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=15).digest()
                before, total = total, (total + (1 + _unpack(digest)) * power) % _PRIME
                rows.append((conv_id, ref, len(text), part, _pack(before), _pack(total)))
            yield record_batch(_TOTALS_ARROW, list(zip(*rows)) or [[]] * 6)

    ordered = turns.sortWithinPartitions("ref").withColumn("part", F.spark_partition_id())
    totals = stored(ordered.select("conv_id", "ref", "part", "role", "text").mapInArrow(scan, _TOTALS), "turn-totals")
    earlier, offsets = 0, {}
    for row in totals.groupBy("part").agg(F.min("ref").alias("first"), F.max_by("after", "ref").alias("total")).orderBy("first").collect():
        offsets[row.part] = earlier
        earlier = (earlier + _unpack(row.total)) % _PRIME
    return totals, offsets


def _conversations(totals: DataFrame, source: Column, taken: Column) -> DataFrame:
    """Where each conversation's turns lie: the first it keeps, the last, and those it takes from its source."""
    own = totals.groupBy("conv_id").agg(F.min("ref").alias("first"), F.count("*").alias("n"))
    own = own.select("*", source.cast("long").alias("source"), taken.cast("long").alias("taken"))
    sources = own.select(F.col("conv_id").alias("source"), F.col("first").alias("source_first"), F.col("n").alias("source_n"))
    return own.join(sources, "source", "left").select(
        "conv_id",
        (F.col("first") + F.least("taken", "n")).alias("kept"),
        (F.col("first") + F.col("n") - 1).alias("last"),
        F.coalesce("source_first", F.lit(1)).alias("source_first"),
        F.least("taken", F.coalesce("source_n", F.lit(0))).alias("n_head"),
    )


def _spliced(conversations: DataFrame, totals: DataFrame, offsets: dict[int, int], base: int) -> DataFrame:
    """The fingerprints of each conversation's head, and how a running total turns into a fingerprint after it."""
    wanted = F.concat(F.array(F.col("kept") - 1), F.sequence(F.col("source_first") - 1, F.col("source_first") - 1 + F.col("n_head")))
    points = conversations.select("conv_id", "kept", F.posexplode(wanted).alias("k", "ref")).join(totals.select("ref", "part", "after", "n_chars"), "ref", "left")
    points = points.groupBy("conv_id", "kept").agg(F.sort_array(F.collect_list(F.struct("k", "ref", "part", "after", "n_chars"))).alias("points"))

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, kept, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before, start, *head = ((_unpack(p["after"]) + offsets.get(p["part"], 0)) % _PRIME for p in found)
                shift = pow(base, -1 - found[1]["ref"], _PRIME)
                prints = [0, *((total - start) * shift % _PRIME for total in head)]
                scale = pow(base, len(head) - kept, _PRIME)
                heads = [dict(zip(("high", "low"), _halves(p)), ref=at["ref"] if d else 0, n_chars=at["n_chars"] if d else 0) for d, (p, at) in enumerate(zip(prints, found[1:]))]
                rows.append((conv_id, _pack(scale), _pack((prints[-1] - scale * before) % _PRIME), heads))
            yield record_batch(_SPLICED_ARROW, list(zip(*rows)) or [[]] * 4)

    return points.mapInArrow(splice, _SPLICED)


def _paths(totals: DataFrame, offsets: dict[int, int], conversations: DataFrame, base: int) -> DataFrame:
    """A row for each conversation and length: the fingerprints of its first turns, and of all but the last of these."""
    spliced = stored(_spliced(conversations, totals, offsets, base).join(conversations, "conv_id"), "spliced")
    heads = spliced.select("conv_id", "heads", F.posexplode("heads").alias("depth", "node"))
    parent = F.get("heads", F.greatest(F.col("depth") - 1, F.lit(0)))
    heads = heads.select("conv_id", F.col("depth").cast("long").alias("depth"), "node.high", "node.low", parent["high"].alias("parent_high"), parent["low"].alias("parent_low"), "node.ref", "node.n_chars")

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, depth, ref, n_chars, part, before, after, scale, moved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = (_halves((_unpack(moved) + _unpack(scale) * (_unpack(total) + offsets[part])) % _PRIME) for total in (after, before))
                rows.append((conv_id, depth, *next(ends), *next(ends), ref, n_chars))
            yield record_batch(_PATHS_ARROW, list(zip(*rows)) or [[]] * 8)

    block = lambda ref: F.floor(ref / _BLOCK)
    ranges = spliced.where("kept <= last").select("conv_id", "kept", "n_head", "scale", "shift", F.explode(F.sequence(block(F.col("kept")), block(F.col("last")))).alias("block"))
    rest = totals.withColumn("block", block(F.col("ref"))).join(ranges, ["conv_id", "block"]).where("ref >= kept")
    depth = (F.col("n_head") + F.col("ref") - F.col("kept") + 1).alias("depth")
    rest = rest.select("conv_id", depth, "ref", "n_chars", "part", "before", "after", "scale", "shift").mapInArrow(shift, _PATHS)
    lengths = conversations.select("conv_id", (F.col("n_head") + F.greatest(F.col("last") - F.col("kept") + 1, F.lit(0))).alias("length"))
    ends = lengths.select("conv_id", F.col("length").alias("depth"), F.lit(True).alias("is_end"))
    return heads.unionByName(rest).join(ends, ["conv_id", "depth"], "left").withColumn("is_end", F.col("is_end").isNotNull())


def _all_alike(paths: DataFrame, turns: DataFrame) -> bool:
    """Whether all conversations of each node have the same parent node and the same last turn.

    Turns that several conversations took from one place are the same; of the
    others, the stored texts are compared.
    """
    node = paths.groupBy(*_NODE).agg(F.count("*").alias("n_convs"), *(f(c).alias(f"{f.__name__}_{c}") for c in ("ref", "parent_high", "parent_low") for f in (F.min, F.max)))
    if not node.where("min_parent_high <> max_parent_high OR min_parent_low <> max_parent_low").isEmpty():
        return False
    compared = _with_nodes(paths.select(*_NODE, "ref"), node.where("min_ref < max_ref").select(*_NODE, "n_convs")).select(*_NODE, "ref").distinct()
    texts = compared.join(turns.select("ref", "role", "text"), "ref")
    same = texts.groupBy(*_NODE).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("role", "text") for f in (F.min, F.max)))
    return same.where("min_role <> max_role OR min_text <> max_text").isEmpty()


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``paths`` at ``nodes``, with these columns; crowded nodes are found by a broadcast, so their rows stay apart."""
    crowded = nodes.where(F.col("n_convs") * _CROWDED >= paths.count())
    few = F.broadcast(crowded.select(*_NODE))
    return paths.join(F.broadcast(crowded), _NODE).unionByName(paths.join(few, _NODE, "left_anti").join(nodes.join(few, _NODE, "left_anti"), _NODE))


def _sums_below(owned: DataFrame) -> DataFrame:
    """Rows of ``conv_id, depth, saved, leaves`` with both summed from their depth to the conversation's end."""
    rows = owned.withColumn("block", F.floor(F.col("depth") / _BLOCK))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"{c}_below") for c in ("saved", "leaves")))
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    rows = rows.join(blocks, ["conv_id", "block"])
    return rows.select("conv_id", *_NODE, *((F.sum(c).over(within) + F.col(f"{c}_below")).alias(c) for c in ("saved", "leaves")))


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids in order, joined by commas."""
    schema = pa.schema([*((name, pa.int64()) for name in _NODE), ("ends_sha256", pa.string())])
    listed = paths.where("is_end").groupBy(*_NODE, F.shiftright("conv_id", _LISTED_BITS).alias("range"))
    listed = listed.agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            rows = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*_NODE, "ids")), strict=True):
                if key == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, running.hexdigest()))
                node, running = key, sha256(ids.encode())
            yield record_batch(schema, list(zip(*rows)) or [[]] * 4)
        if node:
            yield record_batch(schema, list(zip(*[(*node, running.hexdigest())])))

    return listed.repartition(*_NODE).sortWithinPartitions(*_NODE, "range").mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")


def conversation_trie(conversations: DataFrame, source: Column, taken: Column) -> DataFrame:
    """The nodes of the trie of all conversations, each begun with turns of another.

    A conversation, whose turns have ``conv_id, turn, role, text``, is rebuilt:
    its first ``taken`` turns are replaced by the first ``taken`` of the conversation
    ``source`` (all if that has fewer, none if there is no such conversation); both are
    expressions of ``conv_id``.  A node stands for a distinct sequence of first
    turns (role and text), from the empty one on.  Its columns are ``conv_id`` (the
    smallest conversation that starts so), ``depth`` (turns), ``parent_conv_id`` (the
    parent node's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree, itself included), ``saved_tokens`` (characters that storing the
    subtree's turns once saves), ``ends_sha256`` (of the comma-joined ids that end
    here, in order) and ``ref``, the place of its last turn in the order of all.

    Turns go by ``turn``, null first; turns of one number by role and text.  A null
    role or text counts as empty.  Rows without a conversation id take no part, and
    repeated rows are turns of their own.  An empty table gives no nodes.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", blank("role"), blank("text"))
    turns = with_row_number(turns, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "ref")
    for base in count(1_000_003, 2):  # another base in case two sequences ever share a fingerprint
        totals, offsets = _running_totals(turns, base)
        paths = stored(_paths(totals, offsets, _conversations(totals, source, taken), base), "conversation-paths")
        if _all_alike(paths, turns):
            break
    return _nodes(paths)


def _nodes(paths: DataFrame) -> DataFrame:
    nodes = paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("parent_high", "parent_low", "ref", "n_chars"))
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
    children = children.agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("owner").alias("parent_conv_id"), F.col("n_children").alias("siblings"))

    # A node counts once in each subtree above it: through its owner, which passes all these nodes.
    placed = _with_nodes(paths.select("conv_id", *_NODE), nodes.select(*_NODE, "owner", "n_convs", "n_chars", "n_children"))
    owned = F.col("owner") == F.col("conv_id")
    counted = placed.select(
        "conv_id", *_NODE,
        F.when(owned, (F.col("n_convs") - 1) * F.col("n_chars")).otherwise(0).alias("saved"),
        F.when(owned & (F.col("n_children") == 0), 1).otherwise(0).alias("leaves"),
    )
    below = _sums_below(counted).groupBy(*_NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    crowded = F.col("siblings") * _CROWDED >= paths.count()
    key = ["depth", "parent_high", "parent_low"]
    busy = F.broadcast(parents.where(crowded).select(*key, F.col("parent_conv_id").alias("busy_parent")))
    named = nodes.join(busy, key, "left")
    found = named.where("busy_parent is null").join(parents.where(~crowded).drop("siblings"), key, "left")
    named = found.unionByName(named.where("busy_parent is not null").withColumn("parent_conv_id", F.col("busy_parent")))
    none = F.lit(sha256(b"").hexdigest())
    whole = named.join(below, _NODE).join(_end_digests(paths), _NODE, "left")
    return whole.select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"), "ref"
    )
