"""Per-country measures of a snapshot and the KPI rows built from them.

Measures of one snapshot and country:

* ``total_flights`` - aircraft ids that are neither null nor empty; repeated
  ids and grounded aircraft count;
* ``avg_velocity``  - mean of the non-null speeds, grounded aircraft included
  (airborne aircraft only when asked); NULL when there is none;
* ``on_ground``     - vectors flagged as on the ground.

Null and empty country names are dropped; other names are kept as exact text.
All measures are built from partial aggregates, so a country holding a large
share of all vectors is combined on the map side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators import snapshots as S
from skytally.schemas import COUNTRY_MAX_CHARS

MEASURE_FIELDS = ["icao24", "origin_country", "on_ground", "velocity"]


def non_empty(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "")


def partial_country_measures(
    vectors: DataFrame, keys: list[str], airborne_only: bool = False, unnamed: bool = False
) -> DataFrame:
    """Group typed vectors by ``keys`` and country; speed is kept as sum and count.

    Vectors without a country are left out unless ``unnamed``.
    """
    speed = (
        F.when(F.col("on_ground") == F.lit(False), F.col("velocity"))
        if airborne_only
        else F.col("velocity")
    )
    return (
        vectors.where(F.lit(unnamed) | non_empty("origin_country"))
        .groupBy(*keys, "origin_country")
        .agg(
            F.count_if(non_empty("icao24")).alias("total_flights"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speed_n"),
            F.count_if(F.col("on_ground")).alias("on_ground"),
        )
    )


def finish_measures(partial: DataFrame) -> DataFrame:
    """Turn the speed sum and count into ``avg_velocity``."""
    avg = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return partial.withColumn("avg_velocity", avg).drop("speed_sum", "speed_n")


def snapshot_country_kpis(landed: DataFrame, airborne_only: bool = False, strict: bool = False, once: bool = False) -> DataFrame:
    """Measures per valid snapshot and country, from landed documents.

    Each stamp counts once, through its first landing; ``once`` says that ``landed``
    has no stamp twice, which spares looking for it.  A document that isn't
    valid is passed over, or stops the job if ``strict``.
    """
    vectors = S.landing_vectors(landed, MEASURE_FIELDS, strict)
    partial = partial_country_measures(vectors, S.LANDING_KEY, airborne_only)
    kept = partial if once else S.per_first_landing(partial, landed)
    return finish_measures(kept).select(
        "ingested_at", "origin_country", "total_flights", "avg_velocity", "on_ground"
    )


def archive_country_kpis(state_vectors: DataFrame, airborne_only: bool = False) -> DataFrame:
    """Measures per archived snapshot and country, from decoded state vectors."""
    rows = state_vectors.select(
        stamps.ingested_at("source_file").alias("ingested_at"), *MEASURE_FIELDS
    ).where(F.col("ingested_at").isNotNull())
    partial = partial_country_measures(rows, ["ingested_at"], airborne_only)
    return finish_measures(partial).select(
        "ingested_at", "origin_country", "total_flights", "avg_velocity", "on_ground"
    )


def fits_kpi_table(country: Column | str = "origin_country") -> Column:
    """True when the country name fits the KPI table's 100-character column."""
    col = F.col(country) if isinstance(country, str) else country
    return F.char_length(col) <= COUNTRY_MAX_CHARS


def latest_per_window(
    country_kpis: DataFrame, minutes: int = 30, lag: int = 1, keep_overlong: bool = False,
    window_start: dt.datetime | None = None,
) -> DataFrame:
    """KPI rows keyed by (window_start, origin_country); the latest snapshot wins.

    A country missing from a rerun keeps the row of the earlier snapshot.
    Countries too long for the KPI table are left out unless ``keep_overlong``.
    ``ingested_at`` names the winning snapshot.  All rows belong to the window
    ``window_start`` if the caller names one, else to that of their fetch time.
    """
    rows = country_kpis if keep_overlong else country_kpis.where(fits_kpi_table())
    labelled = rows.withColumn(
        "window_start", stamps.named_or_derived(window_start, "ingested_at", minutes, lag)
    )
    latest = labelled.groupBy("window_start", "origin_country").agg(
        F.max_by(
            F.struct("total_flights", "avg_velocity", "on_ground", "ingested_at"),
            F.col("ingested_at"),
        ).alias("w")
    )
    return latest.select(
        "window_start",
        "origin_country",
        "w.total_flights",
        "w.avg_velocity",
        "w.on_ground",
        "w.ingested_at",
    )


def latest_valid_snapshot_per_day(verdicts: DataFrame, minutes: int = 30, lag: int = 1) -> DataFrame:
    """For each run day, the valid snapshot with the greatest fetch time.

    ``verdicts`` holds one row per stamp (``snapshot_verdicts``).
    """
    valid = verdicts.where(F.col("verdict") == "ok").withColumn(
        "run_date", stamps.run_date(stamps.window_start("ingested_at", minutes, lag))
    )
    latest = valid.groupBy("run_date").agg(
        F.max_by(F.struct("ingested_at", "source_file", "n_vectors"), F.col("ingested_at")).alias("s")
    )
    return latest.select("run_date", "s.ingested_at", "s.source_file", "s.n_vectors")
