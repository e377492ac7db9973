"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.staging import stored

#: A mean above this is the sum of several draws, so that exp(-mean) stays above zero.
LARGEST_MEAN = 500.0


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ... until it is 1 in double precision."""
    last = (mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda done, k: F.struct(
            (done["p"] * mean / k).alias("p"),
            F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + done["p"] * mean / k)).alias("sums"),
        ),
        lambda done: done["sums"],
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document for each source: ``source, n_docs, n_chars, target_weight, rate``.

    ``weights`` are the wanted shares of the mixture's characters; sources that
    it leaves out get none.  Without it a source's share is proportional to its
    characters to the power ``smoothing``, which lifts small sources.  The
    mixture has ``epochs`` times the characters of the input.
    """
    totals = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("n_chars")
    )
    if weights is None:
        totals = totals.withColumn("wanted", F.pow("n_chars", F.lit(smoothing)))
    else:
        if not weights or min(weights.values()) < 0:
            raise ValueError("weights must name at least one source and none below zero")
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "_source string, wanted double")
        totals = totals.join(named, totals["source"].eqNullSafe(named["_source"]), "left").drop("_source").fillna(0.0, ["wanted"])
    totals = stored(totals, "source-totals")
    sums = totals.where("n_chars > 0").agg(F.sum("n_chars"), F.sum("wanted")).first()
    all_chars, all_wanted = (float(value or 0.0) for value in sums)
    weight = F.when(F.col("n_chars") > 0, F.try_divide("wanted", F.lit(all_wanted)))
    return totals.select(
        "source",
        "n_docs",
        "n_chars",
        F.coalesce(weight, F.lit(0.0)).alias("target_weight"),
        F.coalesce(weight * epochs * all_chars / F.col("n_chars"), F.lit(0.0)).alias("rate"),
    )


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The documents repeated so that sources reach their target weights, in shuffled order.

    Each document gets a number of copies from a Poisson distribution whose mean
    is its source's repetition rate (see ``repetition_rates``).  The draw inverts
    the distribution at a hash of seed, id and text, so reruns agree; none is a
    possible count.  Returns the input's columns plus ``copy`` (from 1), which
    replaces an input column of that name.  A null source is a source of its
    own; sources without any text get no copies.  Repeated rows draw alike.
    """
    rates = stored(
        repetition_rates(docs, weights, smoothing, epochs).where("rate > 0").select(
            F.col("source").alias("_source"),
            F.ceil(F.col("rate") / LARGEST_MEAN).cast("int").alias("_draws"),
            _cumulative(F.col("rate") / F.ceil(F.col("rate") / LARGEST_MEAN)).alias("_cumulative"),
        ),
        "source-rates",
    )
    columns = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_row"))
    rows = rows.join(rates, F.col("_row.source").eqNullSafe(F.col("_source")))
    text_hash = F.xxhash64("_row.text")
    draw = lambda k: F.size(F.filter("_cumulative", lambda p: p <= _uniform(seed, F.col("_row.doc_id"), F.col("_text"), k)))
    copies = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("_draws")), draw), F.lit(0), lambda a, b: a + b)
    rows = rows.withColumn("_text", text_hash).withColumn("_copies", copies).where("_copies > 0")
    rows = rows.select("_row", "_text", F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_text", "copy")
    shuffled = rows.select("_row", "copy", order.alias("_order")).repartition("_order").sortWithinPartitions("_order")
    return shuffled.select("_row.*", "copy")
