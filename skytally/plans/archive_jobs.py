"""Jobs over the archive of decoded state vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import anomalies, classifier, hotspots, proximity
from skytally.operators import archive as A
from skytally.operators import history as H
from skytally.operators import kpis as K
from skytally.operators import snapshots as S
from skytally.sources import tables


def archive_country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per archived snapshot and country: flights, mean speed, grounded."""
    return K.archive_country_kpis(tables.state_vectors(spark, root))


def country_daily_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per day and country: mean speed of all and of airborne aircraft."""
    return A.country_daily_speed(tables.state_vectors(spark, root))


def stale_vectors(spark: SparkSession, root: str, max_age: int = 60) -> DataFrame:
    """States whose last message is much older than their snapshot."""
    return A.stale_vectors(tables.state_vectors(spark, root), max_age)


def aircraft_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, snapshots and countries per aircraft."""
    return A.aircraft_first_last_seen(tables.state_vectors(spark, root))


def distinct_aircraft_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct aircraft per day and country."""
    return A.distinct_aircraft_per_country_day(tables.state_vectors(spark, root))


def approx_distinct_aircraft_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per day and country."""
    return A.approx_distinct_aircraft_per_country_day(tables.state_vectors(spark, root))


def approx_velocity_percentiles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate speed percentiles per country."""
    return A.approx_velocity_percentiles(tables.state_vectors(spark, root))


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft flying under several callsigns on one day."""
    return A.callsign_changes(tables.state_vectors(spark, root))


def takeoffs_and_landings(spark: SparkSession, root: str) -> DataFrame:
    """When and where each archived aircraft took off and landed."""
    return A.takeoffs_and_landings(tables.state_vectors(spark, root))


def emergency_squawks(spark: SparkSession, root: str) -> DataFrame:
    """States squawking an emergency code."""
    return A.emergency_squawks(tables.state_vectors(spark, root))


def position_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per country, states per position source and their share."""
    return A.position_source_mix(tables.state_vectors(spark, root))


def flight_legs(spark: SparkSession, root: str, gap: int = 3600) -> DataFrame:
    """Each aircraft's airborne sightings split into legs."""
    return A.flight_legs(tables.state_vectors(spark, root), gap)


def kpi_reconcile_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stored KPI rows against rows recomputed from the archive, key by key."""
    recomputed = K.latest_per_window(
        K.archive_country_kpis(tables.state_vectors(spark, root)), keep_overlong=True
    )
    stored = H.dedupe(tables.kpi_history(spark, root))
    return H.reconcile(stored, recomputed)


def proximity_groups(spark: SparkSession, root: str, max_km: float = 10.0, max_alt: float = 300.0) -> DataFrame:
    """Groups of airborne aircraft linked by close pairs within each archived snapshot."""
    return proximity.proximity_groups(tables.state_vectors(spark, root), max_km, max_alt)


def traffic_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Daily geographic density peaks of airborne positions."""
    return hotspots.traffic_hotspots(tables.state_vectors(spark, root))


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Archived states with a speed unusual for their country, phase and altitude."""
    return anomalies.speed_anomalies(tables.state_vectors(spark, root))


def on_ground_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn the on-ground flag from the archive; predict it for landed snapshot vectors."""
    model = classifier.train(tables.state_vectors(spark, root))
    vectors = S.decoded_vectors(tables.snapshots(spark, root), classifier.FEATURES)
    return classifier.predict(model, vectors, ["ingested_at", "position"])


# Reference SQL (DuckDB dialect) over the tables registered under their names.

_STAMP_SQL = (
    r"try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S')"
)

ARCHIVE_COUNTRY_KPIS_SQL = f"""
SELECT {_STAMP_SQL} AS ingested_at, origin_country,
  CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
  avg(velocity) AS avg_velocity,
  CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground
FROM state_vectors
WHERE origin_country IS NOT NULL AND origin_country <> '' AND {_STAMP_SQL} IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_DAILY_SPEED_SQL = f"""
SELECT CAST({_STAMP_SQL} AS DATE) AS day, origin_country, CAST(count(*) AS BIGINT) AS vectors,
  avg(velocity) AS avg_velocity, avg(velocity) FILTER (WHERE on_ground = false) AS airborne_velocity
FROM state_vectors WHERE origin_country IS NOT NULL AND origin_country <> ''
GROUP BY 1, 2
"""

STALE_VECTORS_SQL = """
SELECT source_file, icao24, origin_country, last_contact, snapshot_time,
  snapshot_time - last_contact AS age_seconds
FROM state_vectors WHERE snapshot_time - last_contact > 60
"""

AIRCRAFT_FIRST_LAST_SEEN_SQL = f"""
SELECT icao24, min({_STAMP_SQL}) AS first_seen, max({_STAMP_SQL}) AS last_seen,
  CAST(count(DISTINCT {_STAMP_SQL}) AS BIGINT) AS snapshots,
  CAST(count(DISTINCT origin_country) FILTER (WHERE origin_country <> '') AS BIGINT) AS countries
FROM state_vectors WHERE icao24 IS NOT NULL AND icao24 <> ''
GROUP BY icao24
"""

DISTINCT_AIRCRAFT_PER_COUNTRY_DAY_SQL = f"""
SELECT CAST({_STAMP_SQL} AS DATE) AS day, origin_country,
  CAST(count(DISTINCT icao24) FILTER (WHERE icao24 <> '') AS BIGINT) AS aircraft
FROM state_vectors WHERE origin_country IS NOT NULL AND origin_country <> ''
GROUP BY 1, 2
"""

CALLSIGN_CHANGES_SQL = f"""
WITH c AS (
  SELECT CAST({_STAMP_SQL} AS DATE) AS day, icao24, trim(callsign, ' ') AS callsign
  FROM state_vectors WHERE icao24 IS NOT NULL AND icao24 <> ''
)
SELECT day, icao24, list_sort(list(DISTINCT callsign)) AS callsigns,
  CAST(count(DISTINCT callsign) AS INTEGER) AS n
FROM c WHERE callsign IS NOT NULL AND callsign <> ''
GROUP BY 1, 2 HAVING count(DISTINCT callsign) >= 2
"""

EMERGENCY_SQUAWKS_SQL = f"""
SELECT {_STAMP_SQL} AS ingested_at, icao24, callsign, origin_country, squawk,
  CASE squawk WHEN '7500' THEN 'hijack' WHEN '7600' THEN 'radio_failure' ELSE 'emergency' END AS meaning,
  latitude, longitude
FROM state_vectors WHERE squawk IN ('7500', '7600', '7700')
"""

POSITION_SOURCE_MIX_SQL = """
WITH p AS (
  SELECT origin_country, position_source, CAST(count(*) AS BIGINT) AS vectors
  FROM state_vectors WHERE origin_country IS NOT NULL AND origin_country <> '' GROUP BY 1, 2
)
SELECT origin_country, position_source, vectors,
  vectors / sum(vectors) OVER (PARTITION BY origin_country) AS share FROM p
"""

FLIGHT_LEGS_SQL = f"""
WITH s AS (
  SELECT DISTINCT icao24, {_STAMP_SQL} AS ingested_at FROM state_vectors
  WHERE icao24 IS NOT NULL AND icao24 <> '' AND on_ground = false AND {_STAMP_SQL} IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ingested_at) OVER w IS NULL
                   OR epoch(ingested_at) - epoch(lag(ingested_at) OVER w) > 3600 THEN 1 ELSE 0 END AS new_leg
  FROM s WINDOW w AS (PARTITION BY icao24 ORDER BY ingested_at)
), n AS (
  SELECT *, sum(new_leg) OVER (PARTITION BY icao24 ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS leg_no FROM g
)
SELECT icao24, CAST(leg_no AS INTEGER) AS leg_no, min(ingested_at) AS leg_start, max(ingested_at) AS leg_end,
  CAST(count(*) AS BIGINT) AS sightings
FROM n GROUP BY 1, 2
"""

KPI_RECONCILE_ARCHIVE_SQL = f"""
WITH per AS (
  SELECT {_STAMP_SQL} AS ingested_at, origin_country,
    CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
    avg(velocity) AS avg_velocity, CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground
  FROM state_vectors WHERE origin_country IS NOT NULL AND origin_country <> '' AND {_STAMP_SQL} IS NOT NULL
  GROUP BY 1, 2
), a AS (
  SELECT date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS window_start,
    origin_country, total_flights, avg_velocity, on_ground
  FROM per
  QUALIFY row_number() OVER (PARTITION BY window_start, origin_country ORDER BY ingested_at DESC) = 1
), s AS (
  SELECT * FROM kpi_history
  WHERE window_start BETWEEN (SELECT min(window_start) FROM a) AND (SELECT max(window_start) FROM a)
  QUALIFY row_number() OVER (PARTITION BY window_start, origin_country ORDER BY load_time DESC) = 1
)
SELECT coalesce(s.window_start, a.window_start) AS window_start,
  coalesce(s.origin_country, a.origin_country) AS origin_country,
  CASE WHEN a.window_start IS NULL THEN 'missing_in_archive'
       WHEN s.window_start IS NULL THEN 'missing_in_history'
       WHEN s.total_flights <> a.total_flights OR s.on_ground <> a.on_ground
         OR ((s.avg_velocity IS NULL OR isnan(s.avg_velocity)) <> (a.avg_velocity IS NULL OR isnan(a.avg_velocity)))
         OR abs(s.avg_velocity - a.avg_velocity) > 1e-9 * greatest(abs(s.avg_velocity), abs(a.avg_velocity))
       THEN 'different' ELSE 'same' END AS status,
  s.total_flights AS stored_total_flights, a.total_flights AS archive_total_flights,
  s.avg_velocity AS stored_avg_velocity, a.avg_velocity AS archive_avg_velocity,
  s.on_ground AS stored_on_ground, a.on_ground AS archive_on_ground
FROM s FULL OUTER JOIN a ON s.window_start = a.window_start AND s.origin_country = a.origin_country
"""

TAKEOFFS_AND_LANDINGS_SQL = r"""
WITH seen AS (
  SELECT icao24, try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S') AS seen_at,
    on_ground, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {'lat': latitude, 'lon': longitude} END AS place
  FROM state_vectors WHERE icao24 <> ''
), sightings AS (
  SELECT icao24, seen_at, bool_and(on_ground) AS ground, min(place) AS place FROM seen WHERE seen_at IS NOT NULL
  GROUP BY icao24, seen_at HAVING bool_and(on_ground) = bool_or(on_ground)
), pairs AS (
  SELECT *, lag(seen_at) OVER w AS before_at, lag(ground) OVER w AS before_ground, lag(place) OVER w AS before_place
  FROM sightings WINDOW w AS (PARTITION BY icao24 ORDER BY seen_at)
)
SELECT icao24, CASE WHEN ground THEN 'landing' ELSE 'takeoff' END AS event, before_at AS seen_before, seen_at AS seen_after,
  CASE WHEN ground THEN place.lat ELSE before_place.lat END AS latitude,
  CASE WHEN ground THEN place.lon ELSE before_place.lon END AS longitude
FROM pairs WHERE before_ground <> ground
"""
