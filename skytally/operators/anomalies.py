"""Archived states whose speed is unusual for their country, altitude and phase.

States are grouped by country, flight phase (ground, climb, descent, level)
and 1,500 m altitude band.  Each group's median speed and median absolute
deviation come from mergeable quantile summaries; a state is flagged when its
robust z-score exceeds ``threshold``.  A country's group of fewer than
``min_group`` states says little, so its states are judged against those of all
countries in the same phase and altitude band.  The per-group statistics are a small table, joined back by
broadcast when it is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators.joins import bounded_broadcast

GROUP = ["peers", "phase", "altitude_band"]
# Stands for all countries among the peers; no country has an empty name here.
ALL_COUNTRIES = ""
MAD_SCALE = 1.4826


def with_context(state_vectors: DataFrame) -> DataFrame:
    phase = (
        F.when(F.col("on_ground"), F.lit("ground"))
        .when(F.col("vertical_rate") > 2.5, F.lit("climb"))
        .when(F.col("vertical_rate") < -2.5, F.lit("descent"))
        .otherwise(F.lit("level"))
    )
    altitude = F.coalesce(F.col("baro_altitude"), F.col("geo_altitude"))
    band = F.coalesce(F.floor(altitude / 1500).cast("int"), F.lit(-1))
    return state_vectors.where(
        F.col("velocity").isNotNull() & ~F.isnan("velocity") & F.col("origin_country").isNotNull()
    ).select(
        "source_file",
        stamps.ingested_at("source_file").alias("ingested_at"),
        "icao24",
        "origin_country",
        phase.alias("phase"),
        band.alias("altitude_band"),
        "velocity",
    )


def speed_anomalies(state_vectors: DataFrame, threshold: float = 6.0, min_group: int = 30) -> DataFrame:
    rows = with_context(state_vectors)
    # Each state counts in its country's group and in that of all countries.
    counted = rows.withColumn("peers", F.explode(F.array_distinct(F.array("origin_country", F.lit(ALL_COUNTRIES)))))
    medians = counted.groupBy(*GROUP).agg(
        F.percentile_approx("velocity", 0.5, 1000).alias("median_velocity"),
        F.count(F.lit(1)).alias("group_size"),
    ).where((F.col("group_size") >= min_group) | (F.col("peers") == ALL_COUNTRIES))
    medians = bounded_broadcast(medians)
    deviations = counted.join(medians, GROUP).withColumn(
        "deviation", F.abs(F.col("velocity") - F.col("median_velocity"))
    )
    mads = deviations.groupBy(*GROUP).agg(F.percentile_approx("deviation", 0.5, 1000).alias("mad"))
    stats = bounded_broadcast(medians.join(mads, GROUP))
    large = stats.select(F.col("peers").alias("origin_country"), "phase", "altitude_band", F.lit(True).alias("own"))
    rows = rows.join(large, ["origin_country", "phase", "altitude_band"], "left").withColumn(
        "peers", F.when(F.col("own"), F.col("origin_country")).otherwise(ALL_COUNTRIES)
    )
    scored = rows.join(stats, GROUP).withColumn(
        "robust_z",
        (F.col("velocity") - F.col("median_velocity")) / (F.lit(MAD_SCALE) * F.greatest(F.col("mad"), F.lit(0.5))),
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "source_file",
        "ingested_at",
        "icao24",
        "origin_country",
        "phase",
        "altitude_band",
        "velocity",
        "median_velocity",
        "mad",
        "robust_z",
    )
