"""Nothing is dropped on the way: stray names, long country names, small groups, sparse history.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from skytally.operators import anomalies, forecast
from skytally.sources import landing
from skytally.streaming import jobs

LONG_NAME = "Long " * 21 + "land"


def test_small_groups_are_judged(spark):
    rows = [(f"a{i}", "A", 200.0 + i % 5) for i in range(100)] + [("b1", "B", 201.0), ("b2", "B", 900.0)]
    states = spark.createDataFrame(rows, "icao24 string, origin_country string, velocity double").selectExpr(
        "*", "'flights_20260101103005.json' source_file", "false on_ground", "0D vertical_rate", "9000D baro_altitude", "9000D geo_altitude"
    )
    assert [r.icao24 for r in anomalies.speed_anomalies(states).collect()] == ["b2"]


def test_forecast_reaches_countries_not_seen_lately(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(day, "Old", 7, day), (day + dt.timedelta(days=30), "New", 3, day)]
    kpis = spark.createDataFrame(rows, "window_start timestamp_ntz, origin_country string, total_flights long, load_time timestamp_ntz")
    kpis = kpis.selectExpr("*", "1D avg_velocity", "0L on_ground")
    found = {r.origin_country: r.forecast_flights for r in forecast.next_day_forecast(kpis).collect()}
    assert found == {"Old": 7.0, "New": 3.0}


def test_stored_measures_are_not_sent_to_every_executor(spark):
    schema = "ingested_at timestamp_ntz, origin_country string"
    at = dt.datetime(2026, 1, 1, 10, 30)
    rows = spark.createDataFrame([(at, "Chile"), (at, "Peru")], schema)
    new = jobs.not_stored(rows, spark.createDataFrame([(at, "Peru")], schema))
    assert [r.origin_country for r in new.collect()] == ["Chile"]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
