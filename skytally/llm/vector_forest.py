"""Approximate nearest neighbours by a forest of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
_BITS = 24


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector, as doubles."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


class PrefixForest:
    """Trees of hash strings over one shard: each is a sorted array of sign bits of random projections."""

    def __init__(self, unit: np.ndarray, n_trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.unit = unit.astype(np.float32)
        self.planes = [rng.standard_normal((unit.shape[1], _BITS)) for _ in range(n_trees)]
        codes = [self._codes(unit, planes) for planes in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order, strict=True)]

    @staticmethod
    def _codes(unit: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((unit @ planes > 0) @ (1 << np.arange(_BITS - 1, -1, -1))).astype(np.int64)

    def cosines(self, queries: np.ndarray, k: int, miss: float) -> np.ndarray:
        """For each query a row with the cosines of the vectors that it came upon; minus infinity for others.

        All trees start at the longest prefix that a query shares with a string
        and climb together, a bit at a time.  Queries with the same prefix are
        scored together, against all strings that have it.  A query stops once a
        vector as near as its k-th best so far would have been missed by every tree
        with a probability of at most ``miss``, or at the roots, where every
        row has been seen.
        """
        scores = np.full((len(queries), len(self.unit)), -np.inf, np.float32)
        own = [self._codes(queries, planes) for planes in self.planes]
        seen = np.zeros((len(self.planes), len(queries)), np.int64)
        active = np.arange(len(queries))
        for length in (*range(_BITS, 1, -1), 0):
            for tree, (codes, order) in enumerate(zip(self.sorted, self.order, strict=True)):
                low = own[tree][active] >> (_BITS - length) << (_BITS - length)
                begin, end = np.searchsorted(codes, low), np.searchsorted(codes, low + (1 << (_BITS - length)))
                more = np.flatnonzero(end - begin > seen[tree, active])
                seen[tree, active] = end - begin
                starts, first, group = np.unique(begin[more], return_index=True, return_inverse=True)
                for i, (start, at) in enumerate(zip(starts.tolist(), more[first].tolist(), strict=True)):
                    rows, asked = order[start : end[at]], active[more[group == i]]
                    scores[asked[:, None], rows] = queries[asked] @ self.unit[rows].T
                if not length:
                    break  # one root holds everything
            if len(self.unit) > k:
                kth = np.partition(scores[active], -k - 1, axis=1)[:, -k - 1]  # one more: the query itself may be among them
                together = np.where(np.isneginf(kth), 0, 1 - np.arccos(np.clip(kth, -1, 1)) / np.pi) ** length
                active = active[(1 - together) ** len(self.planes) > miss]
            if not len(active):
                break
        return scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, n_trees: int = 12, miss: float = 0.02, shard_rows: int = 20_000, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; the score is the cosine in
    double precision, ties go to the smaller id, and a vector is never its own
    neighbour.  Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor does one of another length than the query.
    Rows that repeat an id are separate candidates.

    Every vector is in the index, which is split into shards by a hash of the
    id.  Blocks of queries visit all shards, and only each shard's best ``k``
    rows per query are shuffled.
    """
    base, asked = _usable(vectors), _usable(queries)
    n_base, n_asked = base.count(), asked.count()
    shards, blocks = -(-n_base // shard_rows) or 1, -(-n_asked // 4_000) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = base.select(F.size("vector").alias("dims"), part(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "vector")
    asked = asked.select(F.size("vector").alias("dims"), every(shards).alias("shard"), part(blocks).alias("block"), "vec_id", "vector")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _FOUND_ARROW.empty_table()
        ids, wanted = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        own, other = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (shard, block))
        norms, query_norms = np.linalg.norm(own, axis=1), np.linalg.norm(other, axis=1)
        forest, units = PrefixForest(own / norms[:, None], n_trees, seed), other / query_norms[:, None]
        out = []
        for start in range(0, len(block), 256):
            for i, near in enumerate(forest.cosines(units[start : start + 256].astype(np.float32), k, miss), start):
                near[ids == wanted[i]] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                rows = np.flatnonzero((near >= least - 1e-5) & ~np.isneginf(near))  # single precision, so a little more than k
                exact = own[rows] @ other[i] / (norms[rows] * query_norms[i])
                best = np.lexsort((ids[rows], -exact))[:k]
                out += [(wanted[i], ids[rows[b]], exact[b]) for b in best]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _FOUND_ARROW, strict=True)], schema=_FOUND_ARROW) if out else _FOUND_ARROW.empty_table()

    keys = ["dims", "shard", "block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
