"""Global row numbering that never gathers all rows into one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single partition.  Here the rows are range-partitioned and sorted, each sorted
partition counts its rows, and a row's number is the count of all earlier
partitions plus its place in its own partition.  The sorted rows are
checkpointed once, so the counts and the numbers read the same partitions
even when a lost executor makes Spark recompute.  Only one row per partition
(at most the number of shuffle partitions) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.plans.workspace import checkpoint_root

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def with_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows equal in every sort column take consecutive numbers in any order.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_rid", _PARTITION_SHIFT))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint"),
    )
    return numbered.drop("_rid", "_part", "_offset")
