"""Jobs over a small folder of tables, against results worked out by hand.

All aircraft, countries and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from skytally.plans import archive_jobs, history_jobs, load_jobs, snapshot_jobs
from tests import fixtures as X

LONG_NAME = "Land " * 21
DAY = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def tables_dir(spark) -> str:
    folder = tempfile.mkdtemp(prefix="skytally-tables-")

    long_named = X.landing(X.FILE_C, X.document([X.vector("a00001", LONG_NAME, 1.0, False)] * 2))
    docs = [long_named, long_named, X.landing(X.FILE_A, X.document([X.vector(i, "Peru", 1.0, False) for i in ("p0", "new")]))]
    X.landed(spark, docs).drop("landing_id").write.parquet(f"{folder}/snapshots.parquet")

    name = "archive/flights_20260101103005.json"
    peru = [(name, f"p{i}", "Peru", float(i + 1), False, 10.5, 20.5) for i in range(100)] * 2
    chad = [(name, i, "Chad", None, False, 40.5, -70.5) for i in ("c1", "c1", "c2")]
    beside = [(name, "c3", "Chad", None, False, 10.5, 21.5)] * 5
    grounded = [(name, "g1", LONG_NAME, 0.0, True, 0.5, 0.5)] * 3
    spark.createDataFrame(
        peru + chad + beside + grounded,
        "source_file string, icao24 string, origin_country string, velocity double, on_ground boolean, latitude double, longitude double",
    ).write.parquet(f"{folder}/state_vectors.parquet")

    history = [("Peru", 1, 5.0, 1), ("Peru", 2, 6.0, 1), (" peru ", 1500, 1234.567, 7), ("Germany", 3, None, 0)]
    spark.createDataFrame(
        [(X.W10, *row, LOADED) for row in history],
        "window_start timestamp_ntz, origin_country string, total_flights long, avg_velocity double, on_ground long, load_time timestamp_ntz",
    ).write.parquet(f"{folder}/kpi_history.parquet")

    content = 'icao24,origin_country,velocity,on_ground\n000570,"Korea, Republic of",100.5,True\n ab ,"The ""X""",,False\n,,1,\n'
    spark.createDataFrame([("old/flights_silver_20260103.csv", content)], "source_file string, content string").write.parquet(
        f"{folder}/silver_exports.parquet"
    )
    return folder


def _rows(df, *columns) -> set[tuple]:
    rows = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_overlong_names_count_repeated_landings_once(spark, tables_dir):
    found = snapshot_jobs.overlong_country_names(spark, tables_dir)
    assert _rows(found) == {("snapshots", LONG_NAME, 105, 2), ("state_vectors", LONG_NAME, 105, 3)}


def test_small_distinct_counts_are_exact(spark, tables_dir):
    # 100 p, three c and one g in the archive; one more landed that day.
    assert _rows(snapshot_jobs.daily_distinct_aircraft(spark, tables_dir)) == {(DAY, 105), (dt.date(2026, 1, 2), 1)}
    per_country = archive_jobs.approx_distinct_aircraft_per_country_day(spark, tables_dir)
    found = {r.origin_country: r.aircraft_estimate for r in per_country.collect()}
    assert abs(found.pop("Peru") - 100) <= 5
    assert found == {"Chad": 3, LONG_NAME: 1}


def test_speed_percentiles(spark, tables_dir):
    found = archive_jobs.approx_velocity_percentiles_per_country(spark, tables_dir)
    assert _rows(found) == {("Peru", 200, 50.0, 90.0, 99.0), (LONG_NAME, 3, 0.0, 0.0, 0.0)}


def test_hotspots_are_peaks_among_their_neighbours(spark, tables_dir):
    found = archive_jobs.traffic_hotspots(spark, tables_dir)
    assert _rows(found, "day", "hotspot", "cell_lat", "cell_lon", "positions", "block_positions") == {
        (DAY, 1, 10.0, 20.0, 200, 205), (DAY, 2, 40.0, -71.0, 3, 3),
    }


def test_name_variants(spark, tables_dir):
    found = history_jobs.kpi_country_name_variants(spark, tables_dir)
    assert _rows(found, "folded", "variant", "rows") == {("peru", "Peru", 2), ("peru", " peru ", 1)}


def test_detail_table_shows_text(spark, tables_dir):
    found = history_jobs.detail_table(spark, tables_dir)
    assert (X.W10, " peru ", "1500", "1234.57", "7", LOADED) in _rows(found)
    assert (X.W10, "Germany", "3", None, "0", LOADED) in _rows(found)


def test_legacy_files_keep_id_text(spark, tables_dir):
    found = load_jobs.parse_silver_exports(spark, tables_dir)
    assert _rows(found, "run_date", "line_no", "icao24", "origin_country", "velocity", "on_ground") == {
        (dt.date(2026, 1, 3), 1, "000570", "Korea, Republic of", 100.5, True),
        (dt.date(2026, 1, 3), 2, " ab ", 'The "X"', None, False),
        (dt.date(2026, 1, 3), 3, None, None, 1.0, None),
    }
    assert _rows(load_jobs.gold_from_silver_exports(spark, tables_dir)) == {
        (dt.date(2026, 1, 3), "Korea, Republic of", 1, 100.5, 1), (dt.date(2026, 1, 3), 'The "X"', 1, None, 0),
    }


def test_backfill_updates_every_row_of_a_key(spark, tables_dir):
    rows = load_jobs.kpi_backfill_from_archive(spark, tables_dir).collect()
    found = sorted((r.origin_country, r.total_flights, r.avg_velocity, r.on_ground) for r in rows)
    assert found == [(" peru ", 1500, 1234.567, 7), ("Chad", 8, None, 0), ("Germany", 3, None, 0), ("Peru", 200, 50.5, 0), ("Peru", 200, 50.5, 0)]
    assert {r.origin_country for r in rows if r.load_time == LOADED} == {" peru ", "Germany"}
