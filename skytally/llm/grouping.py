"""Connected groups of linked ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.staging import record_batch, stored

_LINKS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: each id with the smallest id it is linked to there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield record_batch(_LINKS_ARROW, [nodes, [root(x) for x in nodes]])


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` for every id in ``links`` (``a``, ``b``); the label is its group's smallest id.

    Union-find first reduces each task's links to a forest.  Rounds of taking the
    smallest label around, and then that label's own, join the forests.  Every
    round is stored, so a lost executor costs one round at most.
    """
    forest = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).mapInArrow(_spanning_links, "a long, b long")
    both = stored(forest.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("link")).select("link.*"), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        seen = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("seen"))
        spread = labels.join(seen, "node").select("node", F.col("label").alias("before"), F.least("label", "seen").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        moved = stored(spread.join(above, "label").select("node", F.least("label", "above").alias("label"), "before"), "labels")
        labels = moved.drop("before")
        if moved.where("label <> before").isEmpty():
            return labels
