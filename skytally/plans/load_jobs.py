"""Jobs that write: archive, daily files, KPI loads and table maintenance.

Each runs its sinks into a fresh folder under the session's checkpoint folder
and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import history as H
from skytally.operators import kpis as K
from skytally.plans import batch, bronze, daily_figures, exports, kpi_table, quarantine, snapshot_jobs, vector_archive
from skytally.plans.workspace import new_run_folder
from skytally.sources import silver_csv, tables


def bronze_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stamped landing once and read the archive back."""
    layout = batch.Layout(new_run_folder(spark, "bronze"))
    landed = tables.snapshots(spark, root)
    bronze.archive_landings(spark, landed, layout.archive)
    return bronze.read_archive(spark, layout.archive).select(
        "source_file", "payload", "ingested_at", "ingest_date"
    )


def silver_daily_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each run day's silver file and read the files back."""
    out = new_run_folder(spark, "silver")
    silver = exports.daily_silver(tables.snapshots(spark, root))
    exports.export_silver(spark, silver.checkpoint(), out)
    back = silver_csv.read_silver(spark, out)
    return back.select("run_date", "icao24", "origin_country", "velocity", "on_ground")


def gold_daily_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each run day's gold file and read the files back."""
    out = new_run_folder(spark, "gold")
    silver = exports.daily_silver(tables.snapshots(spark, root)).checkpoint()
    exports.export_gold(spark, exports.daily_gold(silver), out)
    back = silver_csv.read_gold(spark, out)
    return back.select("run_date", "origin_country", "total_flights", "avg_velocity", "on_ground")


def _seeded_layout(spark: SparkSession, root: str, job: str) -> batch.Layout:
    layout = batch.Layout(new_run_folder(spark, job))
    kpi_table.import_rows(spark, tables.kpi_history(spark, root), layout.kpis)
    return layout


def kpi_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed snapshots into a copy of the KPI history; return the table."""
    layout = _seeded_layout(spark, root, "kpi-load")
    batch.load(spark, tables.snapshots(spark, root), layout)
    return kpi_table.read_kpis(spark, layout.kpis)


def summary_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures after loading the landed snapshots, from the daily sums that the load kept current."""
    layout = _seeded_layout(spark, root, "summary-load")
    batch.load_kpis(spark, tables.snapshots(spark, root), layout)
    return daily_figures.summary(spark, layout.kpis)


def kpi_load_named_window(spark: SparkSession, root: str, window_start: dt.datetime = dt.datetime(2026, 3, 14, 18)) -> DataFrame:
    """Load the landed snapshots as one late run, filed under the window its caller names; return the table."""
    layout = _seeded_layout(spark, root, "kpi-load-named")
    batch.load(spark, tables.snapshots(spark, root), layout, window_start=window_start)
    return kpi_table.read_kpis(spark, layout.kpis)


def rejected_kpi_rows(spark: SparkSession, root: str) -> DataFrame:
    """The KPI rows of the landed snapshots that a load keeps aside, with the reason."""
    layout = batch.Layout(new_run_folder(spark, "rejected-rows"))
    _, rejected = quarantine.split_overlong(batch.kpi_rows(K.snapshot_country_kpis(tables.snapshots(spark, root))))
    quarantine.quarantine_rows(spark, rejected, layout.quarantine)
    return quarantine.read_quarantined_rows(spark, layout.quarantine).drop("ingested_at")


def kpi_backfill_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild KPI rows from the archived vectors and upsert them into a copy of the history."""
    layout = _seeded_layout(spark, root, "kpi-backfill")
    rows = K.latest_per_window(
        K.archive_country_kpis(tables.state_vectors(spark, root)), keep_overlong=True
    ).checkpoint()
    fits, rejected = quarantine.split_overlong(rows)
    quarantine.quarantine_rows(spark, rejected, layout.quarantine)
    kpi_table.upsert_kpis(spark, fits, layout.kpis)
    return kpi_table.read_kpis(spark, layout.kpis)


def state_archive_append(spark: SparkSession, root: str) -> DataFrame:
    """The archive of decoded vectors extended with every newly landed valid snapshot."""
    added = new_run_folder(spark, "vector-archive")
    return vector_archive.append_vectors(spark, tables.snapshots(spark, root), tables.state_vectors(spark, root), added)


def state_archive_compact(spark: SparkSession, root: str) -> DataFrame:
    """The archive of decoded vectors without rows delivered twice, rewritten as few files per day."""
    return vector_archive.compact_vectors(spark, tables.state_vectors(spark, root), new_run_folder(spark, "compact-archive"))


def gold_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold file of every day on record from the layer that still holds the day; read the files back."""
    silver = silver_csv.parse_silver_content(tables.silver_exports(spark, root))
    gold = exports.gold_history(tables.snapshots(spark, root), tables.state_vectors(spark, root), silver).checkpoint()
    out = new_run_folder(spark, "gold-history")
    exports.export_gold(spark, gold, out)
    back = silver_csv.read_gold(spark, out).join(gold.select("run_date", "layer").distinct(), "run_date")
    return back.select("run_date", "origin_country", "total_flights", "avg_velocity", "on_ground", "layer")


def kpi_history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Reduce a copy of the KPI history to one row per key, replacing the table."""
    layout = _seeded_layout(spark, root, "kpi-dedupe")
    kpi_table.replace_rows(spark, H.dedupe(kpi_table.read_stored(spark, layout.kpis)), layout.kpis)
    return kpi_table.read_kpis(spark, layout.kpis)


def parse_silver_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the legacy daily silver CSV files."""
    return silver_csv.parse_silver_content(tables.silver_exports(spark, root))


def gold_from_silver_exports(spark: SparkSession, root: str) -> DataFrame:
    """Run the gold step over the legacy silver files; write and read back the gold files."""
    rows = silver_csv.parse_silver_content(tables.silver_exports(spark, root))
    partial = K.partial_country_measures(rows, ["run_date"])
    gold = K.finish_measures(partial).select(
        "run_date", "origin_country", "total_flights", "avg_velocity", "on_ground"
    )
    out = new_run_folder(spark, "legacy-gold")
    exports.export_gold(spark, gold, out)
    back = silver_csv.read_gold(spark, out)
    return back.select("run_date", "origin_country", "total_flights", "avg_velocity", "on_ground")


def quarantined_landings(spark: SparkSession, root: str) -> DataFrame:
    """Keep unusable landings aside and list them with their reason."""
    layout = batch.Layout(new_run_folder(spark, "quarantine"))
    landed = tables.snapshots(spark, root)
    quarantine.quarantine_landings(spark, landed, layout.quarantine, bronze.touched_dates(landed))
    kept = quarantine.read_quarantined_landings(spark, layout.quarantine)
    landings = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landings"))
    return kept.join(landings, "source_file").select("source_file", "ingested_at", "reason", "landings")



# Reference SQL (DuckDB dialect) over the tables registered under their names.

BRONZE_ARCHIVE_SQL = r"""
WITH stamped AS (
  SELECT source_file, payload, landed_at,
         try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S') AS ingested_at
  FROM snapshots
)
SELECT source_file, payload, ingested_at, CAST(ingested_at AS DATE) AS ingest_date
FROM stamped WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingested_at ORDER BY landed_at, source_file) = 1
"""

QUARANTINE_REJECTS_SQL = r"""
WITH j AS (
  SELECT source_file, landed_at, payload,
    try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S') AS ingested_at
  FROM snapshots
), v AS (
  SELECT *, CASE
      WHEN ingested_at IS NULL THEN 'no_stamp'
      WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'invalid_json'
      WHEN coalesce(json_type(payload, '$.states'), 'NULL') <> 'ARRAY'
           OR json_array_length(payload, '$.states') = 0 THEN 'no_states'
      WHEN list_max(list_transform(json_extract(payload, '$.states[*]'),
                                   lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) END))
           IS DISTINCT FROM 17 THEN 'bad_width'
      ELSE 'ok' END AS reason,
    count(*) OVER (PARTITION BY source_file) AS landings
  FROM j
)
SELECT source_file, ingested_at, reason, CAST(landings AS BIGINT) AS landings FROM (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
) WHERE reason <> 'ok'
"""

KPI_HISTORY_DEDUPE_SQL = """
SELECT window_start, origin_country, total_flights, avg_velocity, on_ground, load_time FROM kpi_history
QUALIFY row_number() OVER (PARTITION BY window_start, origin_country ORDER BY load_time DESC) = 1
"""

# All columns but load_time, which is the time of the load for the rows it writes.
KPI_LOAD_NAMED_WINDOW_SQL = snapshot_jobs.JUDGED_SNAPSHOTS_SQL + r"""
, per_snapshot AS (
  SELECT ingested_at, origin_country,
    CAST(count(*) FILTER (WHERE icao24 IS NOT NULL AND icao24 <> '') AS BIGINT) AS total_flights,
    avg(velocity) AS avg_velocity,
    CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground
  FROM typed WHERE origin_country <> '' AND length(origin_country) <= 100
  GROUP BY ingested_at, origin_country
), fresh AS (
  SELECT * FROM per_snapshot QUALIFY row_number() OVER (PARTITION BY origin_country ORDER BY ingested_at DESC) = 1
), old AS (
  SELECT *, window_start = TIMESTAMP '2026-03-14 18:00:00' AS named FROM kpi_history
)
SELECT o.window_start, o.origin_country,
  CASE WHEN f.ingested_at IS NULL THEN o.total_flights ELSE f.total_flights END,
  CASE WHEN f.ingested_at IS NULL THEN o.avg_velocity ELSE f.avg_velocity END,
  CASE WHEN f.ingested_at IS NULL THEN o.on_ground ELSE f.on_ground END
FROM old o LEFT JOIN fresh f ON o.named AND o.origin_country = f.origin_country
UNION ALL
SELECT TIMESTAMP '2026-03-14 18:00:00', origin_country, total_flights, avg_velocity, on_ground
FROM fresh WHERE origin_country NOT IN (SELECT origin_country FROM old WHERE named)
"""

_LATEST_PER_DAY_SQL = r"""
, latest AS (
  SELECT ingested_at,
    CAST(date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS DATE) AS run_date
  FROM judged WHERE verdict = 'ok'
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY ingested_at DESC) = 1
)
"""

SILVER_DAILY_EXPORT_SQL = snapshot_jobs.JUDGED_SNAPSHOTS_SQL + _LATEST_PER_DAY_SQL + """
SELECT l.run_date, t.icao24, t.origin_country, t.velocity, t.on_ground
FROM typed t JOIN latest l USING (ingested_at)
"""

GOLD_DAILY_EXPORT_SQL = snapshot_jobs.JUDGED_SNAPSHOTS_SQL + _LATEST_PER_DAY_SQL + """
SELECT l.run_date, t.origin_country,
  CAST(count(*) FILTER (WHERE t.icao24 IS NOT NULL AND t.icao24 <> '') AS BIGINT) AS total_flights,
  avg(t.velocity) AS avg_velocity,
  CAST(count(*) FILTER (WHERE t.on_ground) AS BIGINT) AS on_ground
FROM typed t JOIN latest l USING (ingested_at)
WHERE t.origin_country IS NOT NULL AND t.origin_country <> ''
GROUP BY 1, 2
"""

STATE_ARCHIVE_COMPACT_SQL = "SELECT DISTINCT * FROM state_vectors"

GOLD_HISTORY_REBUILD_SQL = snapshot_jobs.JUDGED_SNAPSHOTS_SQL + r"""
, fetched AS (
  SELECT ingested_at, 'snapshots' AS layer, icao24, origin_country, velocity, on_ground FROM typed
  UNION ALL
  SELECT try_strptime(regexp_extract(source_file, '(^|/)flights_([0-9]{14})\.json$', 2), '%Y%m%d%H%M%S'), 'state_vectors',
    icao24, origin_country, velocity, on_ground
  FROM state_vectors
), dated AS (
  SELECT *, CAST(date_trunc('hour', ingested_at) + to_minutes(CAST(minute(ingested_at) // 30 * 30 - 30 AS BIGINT)) AS DATE) AS run_date
  FROM fetched WHERE ingested_at IS NOT NULL
), latest AS (
  SELECT run_date, ingested_at, layer FROM (SELECT DISTINCT run_date, ingested_at, layer FROM dated)
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY ingested_at DESC, layer) = 1
), lines AS (
  SELECT CAST(strptime(regexp_extract(source_file, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
    unnest(string_split(content, chr(10))[2:]) AS line
  FROM silver_exports
), legacy AS (
  SELECT run_date, regexp_extract(line, '^([^,]*),("([^"]*)"|([^,]*)),([^,]*),([^,]*)$', ['icao24', 'q', 'quoted', 'plain', 'velocity', 'on_ground']) AS f
  FROM lines WHERE line <> '' AND run_date NOT IN (SELECT run_date FROM latest)
), vectors_of_day AS (
  SELECT run_date, layer, icao24, origin_country, velocity, on_ground FROM dated JOIN latest USING (run_date, ingested_at, layer)
  UNION ALL
  SELECT run_date, 'silver_exports', f.icao24, f.quoted || f.plain, TRY_CAST(f.velocity AS DOUBLE), f.on_ground = 'True' FROM legacy
)
SELECT run_date, origin_country, CAST(count(*) FILTER (WHERE icao24 <> '') AS BIGINT) AS total_flights, avg(velocity) AS avg_velocity,
  CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground, layer
FROM vectors_of_day WHERE origin_country <> '' GROUP BY run_date, origin_country, layer
"""

STATE_ARCHIVE_APPEND_SQL = snapshot_jobs.JUDGED_SNAPSHOTS_SQL + r"""
, times AS MATERIALIZED (
  SELECT ingested_at, CAST(payload ->> '$.time' AS BIGINT) AS snapshot_time FROM judged WHERE verdict = 'ok'
), fresh AS (
  SELECT 'archive/' || regexp_extract(v.source_file, '[^/]*$') AS source_file, t.snapshot_time, v.vec
  FROM vectors v JOIN times t USING (ingested_at)
  WHERE regexp_extract(v.source_file, '[^/]*$') NOT IN (SELECT regexp_extract(source_file, '[^/]*$') FROM state_vectors)
)
SELECT * FROM state_vectors
UNION ALL
SELECT source_file, snapshot_time, vec ->> '$[0]', vec ->> '$[1]', vec ->> '$[2]',
  CAST(vec ->> '$[3]' AS BIGINT), CAST(vec ->> '$[4]' AS BIGINT), CAST(vec ->> '$[5]' AS DOUBLE), CAST(vec ->> '$[6]' AS DOUBLE),
  CAST(vec ->> '$[7]' AS DOUBLE), CAST(vec ->> '$[8]' AS BOOLEAN), CAST(vec ->> '$[9]' AS DOUBLE), CAST(vec ->> '$[10]' AS DOUBLE),
  CAST(vec ->> '$[11]' AS DOUBLE), CAST(vec -> '$[12]' AS INTEGER[]), CAST(vec ->> '$[13]' AS DOUBLE), vec ->> '$[14]',
  CAST(vec ->> '$[15]' AS BOOLEAN), CAST(vec ->> '$[16]' AS INTEGER)
FROM fresh
"""
