"""The golden scenario: first load, rerun of a window, and a fetch after midnight."""

from __future__ import annotations

import datetime as dt

import pytest

from skytally.operators import kpis as K
from skytally.operators import reports as R
from tests import fixtures as X


def _by_country(rows):
    return {r.origin_country: r for r in rows}


def test_gold_of_first_snapshot(spark):
    rows = K.snapshot_country_kpis(X.golden(spark, "A")).collect()
    airborne = _by_country(K.snapshot_country_kpis(X.golden(spark, "A"), airborne_only=True).collect())
    got = _by_country(rows)
    assert set(got) == set(X.EXPECTED_GOLD_A)
    for country, (flights, speed, grounded, airborne_speed) in X.EXPECTED_GOLD_A.items():
        assert got[country].total_flights == flights
        assert got[country].avg_velocity == speed
        assert got[country].on_ground == grounded
        assert airborne[country].avg_velocity == airborne_speed


def test_repeated_landing_counts_once(spark):
    a = X.landing(X.FILE_A, X.document(X.SNAPSHOT_A))
    twice = X.landed(spark, [a, a, (a[0], a[1], a[2] + dt.timedelta(hours=3))])
    got = _by_country(K.snapshot_country_kpis(twice).collect())
    assert got["United States"].total_flights == 4
    assert got["United States"].on_ground == 1


def test_first_landing_wins_when_copies_differ(spark):
    first = X.landing(X.FILE_A, X.document(X.SNAPSHOT_A))
    later = (X.FILE_A, X.document(X.SNAPSHOT_C), first[2] + dt.timedelta(days=2))
    got = _by_country(K.snapshot_country_kpis(X.landed(spark, [later, first])).collect())
    assert got["United States"].total_flights == 4


def _history(rows):
    return {
        (r.window_start, r.origin_country): (r.total_flights, r.avg_velocity, r.on_ground) for r in rows
    }


def test_latest_rows_per_window(spark):
    rows = K.latest_per_window(K.snapshot_country_kpis(X.golden(spark))).collect()
    assert _history(rows) == X.EXPECTED_HISTORY


def _history_frame(spark):
    rows = [
        (w, c, f, s, g, dt.datetime(2026, 1, 2)) for (w, c), (f, s, g) in X.EXPECTED_HISTORY.items()
    ]
    return spark.createDataFrame(
        rows,
        "window_start timestamp_ntz, origin_country string, total_flights bigint, avg_velocity double, "
        "on_ground bigint, load_time timestamp_ntz",
    )


def test_reports_over_golden_history(spark):
    kpis = _history_frame(spark)
    s = R.summary(kpis).first()
    assert (s.total_flights, s.total_countries, s.avg_global_velocity, s.total_on_ground) == (9, 5, 167.5, 3)
    assert {r.status: r["count"] for r in R.air_ground(kpis).collect()} == {"In Air": 6, "On Ground": 3}
    top = R.top_rows(kpis, 3).orderBy("row_no").collect()
    assert [(r.origin_country, r.total_flights) for r in top] == [
        ("United States", 3), ("United States", 2), ("France", 1)
    ]
    bars = R.top_country_totals(kpis, 3).orderBy("bar_order").collect()
    assert [(r.origin_country, r.total_flights, r.bar_order) for r in bars] == [
        ("France", 1, 1), ("United States", 5, 2)
    ]
    text = R.format_summary(R.summary(kpis)).first()
    assert tuple(text) == ("9", "5", "167.5 m/s", "3")


@pytest.mark.parametrize("pattern,count", [("united", 2), ("TÜRK", 1), ("^[fg]", 2), ("", 6)])
def test_search(spark, pattern, count):
    assert R.search_country(_history_frame(spark), pattern).count() == count


def test_search_rejects_bad_pattern(spark):
    with pytest.raises(Exception):
        R.search_country(_history_frame(spark), "(").collect()


def test_reports_on_empty_table(spark):
    empty = _history_frame(spark).limit(0)
    s = R.summary(empty).first()
    assert (s.total_flights, s.total_countries, s.avg_global_velocity, s.total_on_ground) == (0, 0, None, 0)
    assert {r.status: r["count"] for r in R.air_ground(empty).collect()} == {"In Air": 0, "On Ground": 0}
    assert tuple(R.format_summary(R.summary(empty)).first()) == ("0", "0", None, "0")
