"""Jobs over the landed snapshots table.

Each function takes a session and the folder holding the tables and returns
the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators import feed
from skytally.operators import kpis as K
from skytally.operators import snapshots as S
from skytally.plans import quarantine
from skytally.plans.workspace import new_run_folder
from skytally.schemas import SILVER_COLUMNS
from skytally.sources import tables


def validate_snapshots(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Verdict, vector count and widest vector of every stamped snapshot.

    Those that aren't valid are written aside with their verdict, or fail the job if ``strict``.
    """
    v = quarantine.judge_snapshots(spark, tables.snapshots(spark, root), new_run_folder(spark, "verdicts"), strict)
    return v.select("source_file", "ingested_at", "verdict", "n_vectors", "max_width")


def snapshot_windows(spark: SparkSession, root: str, minutes: int = 30, lag: int = 1) -> DataFrame:
    """Fetch time, reporting window and run day of every stamped snapshot."""
    first = S.first_landings(tables.snapshots(spark, root))
    window = stamps.window_start("ingested_at", minutes, lag)
    return first.select(
        "source_file",
        "ingested_at",
        window.alias("window_start"),
        stamps.run_date(window).alias("run_date"),
    )


def explode_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per vector of each valid snapshot, values as JSON text."""
    return S.text_vectors(tables.snapshots(spark, root))


def decode_states(spark: SparkSession, root: str) -> DataFrame:
    """All 17 positions of every vector of the valid snapshots, named and typed."""
    return S.decoded_vectors(tables.snapshots(spark, root))


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """The four silver columns of every vector of every valid snapshot."""
    return S.decoded_vectors(tables.snapshots(spark, root), SILVER_COLUMNS).select(
        "ingested_at", "position", *SILVER_COLUMNS
    )


def country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and country: flights, mean speed and grounded aircraft."""
    return K.snapshot_country_kpis(tables.snapshots(spark, root))


def country_kpis_airborne_only(spark: SparkSession, root: str) -> DataFrame:
    """As ``country_kpis`` with the mean speed over airborne aircraft only."""
    return K.snapshot_country_kpis(tables.snapshots(spark, root), airborne_only=True)


def kpi_rows_latest(spark: SparkSession, root: str) -> DataFrame:
    """KPI rows per window and country, the latest snapshot winning."""
    return K.latest_per_window(K.snapshot_country_kpis(tables.snapshots(spark, root)))


def latest_snapshot_per_day(spark: SparkSession, root: str) -> DataFrame:
    """For each run day, its latest valid snapshot and vector count."""
    verdicts = S.snapshot_verdicts(tables.snapshots(spark, root))
    return K.latest_valid_snapshot_per_day(verdicts)


def snapshot_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots per fetch day and verdict."""
    return feed.quality_by_day(S.snapshot_verdicts(tables.snapshots(spark, root)))


def late_landings(spark: SparkSession, root: str, max_delay: int = 3600) -> DataFrame:
    """Snapshots that landed more than ``max_delay`` seconds after their fetch."""
    return feed.late_landings(tables.snapshots(spark, root), max_delay)


def rerun_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows fetched more than once."""
    return feed.rerun_windows(S.snapshot_verdicts(tables.snapshots(spark, root)))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """File names that landed more than once and whether their contents agree."""
    return feed.duplicate_landings(tables.snapshots(spark, root))


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vectors, distinct aircraft and countries, missing speeds and grounded per snapshot."""
    return feed.snapshot_profile(tables.snapshots(spark, root))


def overlong_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Country names too long for the KPI table, in snapshots and archive."""
    return feed.overlong_country_names(
        tables.snapshots(spark, root), tables.state_vectors(spark, root)
    )


def stray_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed names without a fetch stamp."""
    return feed.stray_files(tables.snapshots(spark, root))


def envelope_time_skew(spark: SparkSession, root: str) -> DataFrame:
    """Fetch stamp minus the document's own time."""
    return feed.envelope_time_skew(tables.snapshots(spark, root))


def daily_distinct_aircraft(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct aircraft per fetch day over the archive and the valid snapshots.

    Both sources are reduced to HyperLogLog sketches per day (snapshots per
    landing first, keeping only first landings), and the sketches are merged.
    A sketch has 2 to the power ``lg_k`` registers.
    """
    landed = tables.snapshots(spark, root)
    aircraft = F.when(K.non_empty("icao24"), F.col("icao24"))
    vectors = S.landing_vectors(landed, ["icao24"])
    per_landing = vectors.groupBy(*S.LANDING_KEY).agg(F.hll_sketch_agg(aircraft, lg_k).alias("sketch"))
    from_snapshots = S.per_first_landing(per_landing, landed).select(
        F.col("ingested_at").cast("date").alias("day"), "sketch"
    )
    archive = tables.state_vectors(spark, root).select(
        stamps.ingested_at("source_file").cast("date").alias("day"), "icao24"
    )
    from_archive = archive.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.hll_sketch_agg(aircraft, lg_k).alias("sketch")
    )
    merged = from_snapshots.unionByName(from_archive).groupBy("day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("aircraft_estimate"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their own names.  Tests compare each job
# with its statement.

# Stamped snapshots, first landing per stamp, with the verdict of the payload.
JUDGED_SNAPSHOTS_SQL = r"""
WITH stamped AS (
  SELECT source_file, payload, landed_at,
         try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2),
                      '%Y%m%d%H%M%S') AS ingested_at
  FROM snapshots
), firsts AS (
  SELECT * FROM stamped WHERE ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ingested_at ORDER BY landed_at, source_file) = 1
), judged AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'invalid_json'
      WHEN coalesce(json_type(payload, '$.states'), 'NULL') <> 'ARRAY'
           OR json_array_length(payload, '$.states') = 0 THEN 'no_states'
      WHEN list_max(list_transform(json_extract(payload, '$.states[*]'),
                                   lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) END))
           IS DISTINCT FROM 17 THEN 'bad_width'
      ELSE 'ok'
    END AS verdict
  FROM firsts
), vectors AS (
  SELECT ingested_at, source_file,
         unnest(json_extract(payload, '$.states[*]')) AS vec,
         unnest(range(CAST(json_array_length(payload, '$.states') AS BIGINT))) AS position
  FROM judged WHERE verdict = 'ok'
), typed AS (
  SELECT ingested_at, CAST(position AS INTEGER) AS position,
    CASE WHEN json_type(vec, '$[0]') = 'VARCHAR' THEN json_extract_string(vec, '$[0]') END AS icao24,
    CASE WHEN json_type(vec, '$[2]') = 'VARCHAR' THEN json_extract_string(vec, '$[2]') END AS origin_country,
    CASE WHEN json_type(vec, '$[8]') = 'BOOLEAN' THEN json_extract_string(vec, '$[8]') = 'true' END AS on_ground,
    CASE WHEN json_type(vec, '$[9]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(vec, '$[9]') AS DOUBLE) END AS velocity
  FROM vectors
)
"""

VALIDATE_SNAPSHOTS_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT source_file, ingested_at, verdict,
  CASE WHEN verdict IN ('ok', 'bad_width') OR (verdict = 'no_states' AND json_type(payload, '$.states') = 'ARRAY')
       THEN CAST(json_array_length(payload, '$.states') AS BIGINT) END AS n_vectors,
  CASE WHEN verdict IN ('ok', 'bad_width')
       THEN CAST(list_max(list_transform(json_extract(payload, '$.states[*]'), lambda x: json_array_length(x))) AS INTEGER)
  END AS max_width
FROM judged
"""

SNAPSHOT_WINDOWS_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT source_file, ingested_at,
  date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS window_start,
  CAST(date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS DATE) AS run_date
FROM firsts
"""

SILVER_ROWS_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT ingested_at, position, icao24, origin_country, velocity, on_ground FROM typed
"""

COUNTRY_KPIS_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT ingested_at, origin_country,
  CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
  avg(velocity) AS avg_velocity,
  CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground
FROM typed WHERE origin_country IS NOT NULL AND origin_country <> ''
GROUP BY ingested_at, origin_country
"""

COUNTRY_KPIS_AIRBORNE_ONLY_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT ingested_at, origin_country,
  CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
  avg(velocity) FILTER (WHERE on_ground = false) AS avg_velocity,
  CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground
FROM typed WHERE origin_country IS NOT NULL AND origin_country <> ''
GROUP BY ingested_at, origin_country
"""

KPI_ROWS_LATEST_SQL = JUDGED_SNAPSHOTS_SQL + r"""
, per_snapshot AS (
  SELECT ingested_at, origin_country,
    CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
    avg(velocity) AS avg_velocity,
    CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground,
    date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS window_start
  FROM typed WHERE origin_country IS NOT NULL AND origin_country <> '' AND length(origin_country) <= 100
  GROUP BY ingested_at, origin_country
)
SELECT window_start, origin_country, total_flights, avg_velocity, on_ground, ingested_at
FROM per_snapshot
QUALIFY row_number() OVER (PARTITION BY window_start, origin_country ORDER BY ingested_at DESC) = 1
"""

LATEST_SNAPSHOT_PER_DAY_SQL = JUDGED_SNAPSHOTS_SQL + r"""
, valid AS (
  SELECT ingested_at, source_file, CAST(json_array_length(payload, '$.states') AS BIGINT) AS n_vectors,
    CAST(date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS DATE) AS run_date
  FROM judged WHERE verdict = 'ok'
)
SELECT run_date, ingested_at, source_file, n_vectors FROM valid
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY ingested_at DESC) = 1
"""

SNAPSHOT_QUALITY_BY_DAY_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT CAST(ingested_at AS DATE) AS ingest_date, verdict, CAST(count(*) AS BIGINT) AS files
FROM judged GROUP BY ALL
"""

RERUN_WINDOWS_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS window_start,
  CAST(count(*) AS BIGINT) AS snapshots, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM judged WHERE verdict = 'ok' GROUP BY 1 HAVING count(*) >= 2
"""

SNAPSHOT_PROFILE_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT ingested_at, CAST(count(*) AS BIGINT) AS vectors,
  CAST(count(DISTINCT icao24) FILTER (WHERE icao24 <> '') AS BIGINT) AS aircraft,
  CAST(count(DISTINCT origin_country) FILTER (WHERE origin_country <> '') AS BIGINT) AS countries,
  CAST(count(*) FILTER (WHERE velocity IS NULL) AS BIGINT) AS null_velocity,
  CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS grounded
FROM typed GROUP BY ingested_at
"""

ENVELOPE_TIME_SKEW_SQL = JUDGED_SNAPSHOTS_SQL + r"""
SELECT ingested_at, CAST(json_extract(payload, '$.time') AS BIGINT) AS snapshot_time,
  CAST(epoch(ingested_at) AS BIGINT) - CAST(json_extract(payload, '$.time') AS BIGINT) AS skew_seconds
FROM judged
WHERE verdict <> 'invalid_json' AND json_type(payload, '$.time') IN ('BIGINT', 'UBIGINT')
"""

STRAY_FILES_SQL = r"""
SELECT source_file, CAST(count(*) AS BIGINT) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM snapshots
WHERE try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S') IS NULL
GROUP BY source_file
"""

LATE_LANDINGS_SQL = r"""
WITH s AS (
  SELECT DISTINCT source_file, landed_at,
    try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S') AS ingested_at
  FROM snapshots
)
SELECT source_file, ingested_at, landed_at,
  CAST(floor(epoch(landed_at) - epoch(ingested_at)) AS BIGINT) AS delay_seconds
FROM s WHERE ingested_at IS NOT NULL AND epoch(landed_at) - epoch(ingested_at) > 3600
"""

DUPLICATE_LANDINGS_SQL = r"""
SELECT source_file, CAST(count(*) AS BIGINT) AS landings, CAST(count(DISTINCT payload) AS BIGINT) AS payloads,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM snapshots GROUP BY source_file HAVING count(*) >= 2
"""
