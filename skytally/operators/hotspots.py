"""Geographic traffic hotspots per day.

Airborne positions are counted per day in cells of a latitude/longitude grid.
A hotspot is a cell holding at least ``min_share`` of the day's positions and at
least as many as each of its eight neighbours (ties go to the smaller cell id); its
size is the count of its 3x3 block.  Everything is aggregated on the
executors: positions become cell counts before any shuffle, and each cell's
count is sent to its neighbours as nine small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators.kpis import non_empty


def traffic_hotspots(state_vectors: DataFrame, cell_deg: float = 1.0, min_share: float = 0.0005) -> DataFrame:
    airborne = state_vectors.where(
        (F.col("on_ground") == F.lit(False))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        stamps.ingested_at("source_file").cast("date").alias("day"),
        F.floor(F.col("latitude") / cell_deg).cast("int").alias("cy"),
        F.floor(F.col("longitude") / cell_deg).cast("int").alias("cx"),
        "latitude",
        "longitude",
        F.when(non_empty("icao24"), F.col("icao24")).alias("icao24"),
    ).where(F.col("day").isNotNull())
    cells = airborne.groupBy("day", "cy", "cx").agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        F.approx_count_distinct("icao24").alias("aircraft"),
    )
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = cells.select("day", "cy", "cx", "positions", F.explode(steps).alias("dy"))
    spread = spread.select("*", F.explode(steps).alias("dx")).select(
        "day",
        (F.col("cy") + F.col("dy")).alias("ty"),
        (F.col("cx") + F.col("dx")).alias("tx"),
        "cy",
        "cx",
        "positions",
    )
    # For each target cell: the strongest cell of its 3x3 block and the block's total.
    best = spread.groupBy("day", F.col("ty").alias("cy"), F.col("tx").alias("cx")).agg(
        F.max(F.struct("positions", (-F.col("cy")).alias("ny"), (-F.col("cx")).alias("nx"))).alias("top"),
        F.sum("positions").alias("block_positions"),
    )
    totals = cells.groupBy("day").agg(F.sum("positions").alias("day_positions"))
    peaks = cells.join(best, ["day", "cy", "cx"]).join(totals, "day").where(
        (F.col("positions") >= min_share * F.col("day_positions"))
        & (F.col("top.positions") == F.col("positions"))
        & (-F.col("top.ny") == F.col("cy"))
        & (-F.col("top.nx") == F.col("cx"))
    )
    ranked = peaks.withColumn(
        "hotspot",
        F.row_number().over(Window.partitionBy("day").orderBy(F.col("block_positions").desc(), "cy", "cx")),
    )
    return ranked.select(
        "day",
        F.col("hotspot").cast("int").alias("hotspot"),
        "center_lat",
        "center_lon",
        (F.col("cy") * cell_deg).alias("cell_lat"),
        (F.col("cx") * cell_deg).alias("cell_lon"),
        "positions",
        "block_positions",
        "aircraft",
    )
