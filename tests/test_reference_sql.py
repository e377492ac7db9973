"""Each job against the statement that states its result, over the given tables."""

from __future__ import annotations

import os

import pytest

from skytally.plans import archive_jobs, history_jobs, load_jobs, snapshot_jobs
from tests.helpers import duck_rows, same_rows

CASES = [
    (snapshot_jobs.validate_snapshots, snapshot_jobs.VALIDATE_SNAPSHOTS_SQL),
    (snapshot_jobs.snapshot_windows, snapshot_jobs.SNAPSHOT_WINDOWS_SQL),
    (snapshot_jobs.silver_rows, snapshot_jobs.SILVER_ROWS_SQL),
    (snapshot_jobs.country_kpis, snapshot_jobs.COUNTRY_KPIS_SQL),
    (snapshot_jobs.country_kpis_airborne_only, snapshot_jobs.COUNTRY_KPIS_AIRBORNE_ONLY_SQL),
    (snapshot_jobs.kpi_rows_latest, snapshot_jobs.KPI_ROWS_LATEST_SQL),
    (snapshot_jobs.latest_snapshot_per_day, snapshot_jobs.LATEST_SNAPSHOT_PER_DAY_SQL),
    (snapshot_jobs.snapshot_quality_by_day, snapshot_jobs.SNAPSHOT_QUALITY_BY_DAY_SQL),
    (snapshot_jobs.rerun_windows, snapshot_jobs.RERUN_WINDOWS_SQL),
    (snapshot_jobs.snapshot_profile, snapshot_jobs.SNAPSHOT_PROFILE_SQL),
    (snapshot_jobs.envelope_time_skew, snapshot_jobs.ENVELOPE_TIME_SKEW_SQL),
    (snapshot_jobs.stray_files, snapshot_jobs.STRAY_FILES_SQL),
    (snapshot_jobs.late_landings, snapshot_jobs.LATE_LANDINGS_SQL),
    (snapshot_jobs.duplicate_landings, snapshot_jobs.DUPLICATE_LANDINGS_SQL),
    (history_jobs.kpi_summary, history_jobs.KPI_SUMMARY_SQL),
    (history_jobs.air_ground_split, history_jobs.AIR_GROUND_SPLIT_SQL),
    (history_jobs.history_by_traffic, history_jobs.HISTORY_BY_TRAFFIC_SQL),
    (history_jobs.top_rows_by_traffic, history_jobs.TOP_ROWS_BY_TRAFFIC_SQL),
    (history_jobs.top_country_totals, history_jobs.TOP_COUNTRY_TOTALS_SQL),
    (history_jobs.search_country, history_jobs.SEARCH_COUNTRY_SQL),
    (history_jobs.search_summary, history_jobs.SEARCH_SUMMARY_SQL),
    (history_jobs.format_summary, history_jobs.FORMAT_SUMMARY_SQL),
    (history_jobs.summary_per_window, history_jobs.SUMMARY_PER_WINDOW_SQL),
    (history_jobs.summary_per_day, history_jobs.SUMMARY_PER_DAY_SQL),
    (history_jobs.top_rows_per_window, history_jobs.TOP_ROWS_PER_WINDOW_SQL),
    (history_jobs.country_daily_totals, history_jobs.COUNTRY_DAILY_TOTALS_SQL),
    (history_jobs.country_traffic_share, history_jobs.COUNTRY_TRAFFIC_SHARE_SQL),
    (history_jobs.kpi_history_duplicate_keys, history_jobs.KPI_HISTORY_DUPLICATE_KEYS_SQL),
    (history_jobs.kpi_history_gaps, history_jobs.KPI_HISTORY_GAPS_SQL),
    (archive_jobs.archive_country_kpis, archive_jobs.ARCHIVE_COUNTRY_KPIS_SQL),
    (archive_jobs.country_daily_speed, archive_jobs.COUNTRY_DAILY_SPEED_SQL),
    (archive_jobs.stale_vectors, archive_jobs.STALE_VECTORS_SQL),
    (archive_jobs.aircraft_first_last_seen, archive_jobs.AIRCRAFT_FIRST_LAST_SEEN_SQL),
    (archive_jobs.distinct_aircraft_per_country_day, archive_jobs.DISTINCT_AIRCRAFT_PER_COUNTRY_DAY_SQL),
    (archive_jobs.callsign_changes, archive_jobs.CALLSIGN_CHANGES_SQL),
    (archive_jobs.emergency_squawks, archive_jobs.EMERGENCY_SQUAWKS_SQL),
    (archive_jobs.position_source_mix, archive_jobs.POSITION_SOURCE_MIX_SQL),
    (archive_jobs.flight_legs, archive_jobs.FLIGHT_LEGS_SQL),
    (archive_jobs.takeoffs_and_landings, archive_jobs.TAKEOFFS_AND_LANDINGS_SQL),
    (archive_jobs.kpi_reconcile_archive, archive_jobs.KPI_RECONCILE_ARCHIVE_SQL),
    (load_jobs.bronze_archive, load_jobs.BRONZE_ARCHIVE_SQL),
    (load_jobs.quarantined_landings, load_jobs.QUARANTINE_REJECTS_SQL),
    (load_jobs.kpi_history_dedupe, load_jobs.KPI_HISTORY_DEDUPE_SQL),
    (load_jobs.silver_daily_export, load_jobs.SILVER_DAILY_EXPORT_SQL),
    (load_jobs.gold_daily_export, load_jobs.GOLD_DAILY_EXPORT_SQL),
    (load_jobs.gold_history_rebuild, load_jobs.GOLD_HISTORY_REBUILD_SQL),
    (load_jobs.state_archive_compact, load_jobs.STATE_ARCHIVE_COMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_statement(spark, data_dir, job, sql):
    tables_dir = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in job(spark, tables_dir).collect()]
    assert same_rows(got, duck_rows(tables_dir, sql)) == []


ODD = [
    (snapshot_jobs.validate_snapshots, snapshot_jobs.VALIDATE_SNAPSHOTS_SQL),
    (snapshot_jobs.kpi_rows_latest, snapshot_jobs.KPI_ROWS_LATEST_SQL),
    (history_jobs.kpi_history_duplicate_keys, history_jobs.KPI_HISTORY_DUPLICATE_KEYS_SQL),
    (history_jobs.kpi_summary, history_jobs.KPI_SUMMARY_SQL),
    (load_jobs.gold_history_rebuild, load_jobs.GOLD_HISTORY_REBUILD_SQL),
    (load_jobs.state_archive_compact, load_jobs.STATE_ARCHIVE_COMPACT_SQL),
    (archive_jobs.kpi_reconcile_archive, archive_jobs.KPI_RECONCILE_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[job.__name__ for job, _ in ODD])
def test_job_matches_statement_on_odd_rows(spark, data_dir, job, sql):
    tables_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables_dir):
        pytest.skip("no odd tables next to the scaled ones")
    got = [tuple(r) for r in job(spark, tables_dir).collect()]
    assert same_rows(got, duck_rows(tables_dir, sql)) == []
