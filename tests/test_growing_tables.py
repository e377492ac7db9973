"""The vector archive, the last known positions and the catalog's KPI table, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from skytally.plans import batch, vector_archive
from skytally.schemas import VECTOR_FIELDS
from skytally.streaming import jobs
from tests import fixtures as X

ARCHIVE = "source_file string, snapshot_time long, " + ", ".join(f"{name} {kind}" for name, kind in VECTOR_FIELDS)


def test_vector_archive_takes_each_fetch_once(spark, work_dir):
    wrong = list(X.EXAMPLE_VECTOR)
    wrong[3], wrong[5], wrong[12] = "7", True, [1, 2.5]
    old, new, bad = (f"landing/flights_2026010110{m}05.json" for m in (10, 20, 30))
    landed = X.landed(spark, [
        X.landing(old, X.document([X.EXAMPLE_VECTOR])),
        X.landing(new, X.document([X.EXAMPLE_VECTOR, wrong, ["short"]], time=99)),
        X.landing(new, X.document([X.EXAMPLE_VECTOR] * 5), delay_seconds=60),
        X.landing(bad, '{"states": []}'),
    ])
    archived = spark.createDataFrame([("archive/flights_20260101101005.json", 1, *X.EXAMPLE_VECTOR[:11], 0.0, *X.EXAMPLE_VECTOR[12:])] * 2, ARCHIVE)
    path = os.path.join(work_dir, "added")
    for _ in range(2):
        rows = vector_archive.append_vectors(spark, landed, archived, path)
        assert rows.schema.simpleString() == archived.schema.simpleString()
        added = rows.where("snapshot_time = 99").collect()
        assert rows.count() == 5 and len(added) == 3
    assert {r.source_file for r in added} == {"archive/flights_20260101102005.json"}
    found = {(r.icao24, r.time_position, r.longitude, r.sensors and tuple(r.sensors)) for r in added}
    assert found == {("a00001", 1767263400, -73.5, (1, 2)), ("a00001", None, None, None), ("short", None, None, None)}


def test_compacting_again_changes_nothing_and_leaves_the_old_version(spark, work_dir):
    row = ("archive/flights_20260101101005.json", 1, *X.EXAMPLE_VECTOR[:11], float("nan"), *X.EXAMPLE_VECTOR[12:])
    archived = spark.createDataFrame([row, row, ("archive/unnamed", *row[1:]), (row[0], 2, *row[2:])], ARCHIVE)
    first = vector_archive.compact_vectors(spark, archived, work_dir)
    again = vector_archive.compact_vectors(spark, first, work_dir)
    for rows in (first, again, vector_archive.read_compacted(spark, work_dir, archived.schema)):
        assert rows.count() == 3 and rows.columns == archived.columns


def test_last_positions_prefer_new_located_vectors(spark):
    day = dt.datetime(2026, 1, 1)
    later = day + dt.timedelta(hours=1)
    rows = [
        ("a", day, 0, 1.0, 1.0), ("a", day, 1, 2.0, 2.0), ("a", later, 0, None, 9.0),
        ("b", later, 0, 3.0, 3.0), ("b", day, 5, 4.0, 4.0), ("", day, 0, 1.0, 1.0), (None, day, 0, 1.0, 1.0), ("c", day, 0, 1.0, None),
    ]
    seen = spark.createDataFrame(rows, "icao24 string, ingested_at timestamp_ntz, position int, longitude double, latitude double").selectExpr(
        "*", "'' callsign", "'X' origin_country", "0D baro_altitude", "false on_ground", "0D velocity", "0D true_track"
    )
    assert {(r.icao24, r.longitude) for r in jobs.last_positions(seen).collect()} == {("a", 2.0), ("b", 3.0)}


def test_positions_stream_ignores_stamps_that_land_again(spark, work_dir):
    folder = os.path.join(work_dir, "landing")
    moved = list(X.EXAMPLE_VECTOR)
    moved[5] = 11.0
    layout = batch.Layout(os.path.join(work_dir, "out"))
    name = "landing/flights_20260101103005.json"
    for vector in (X.EXAMPLE_VECTOR, moved):
        X.landed(spark, [X.landing(name, X.document([vector]))]).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("source_file string, payload string, landed_at timestamp_ntz").parquet(folder)
        jobs.start_sightings(stream, layout, os.path.join(work_dir, "cp"), available_now=True).awaitTermination()
        jobs.start_aircraft_positions(spark, layout, os.path.join(work_dir, "state"), available_now=True).awaitTermination()
        found = jobs.read_aircraft_positions(spark, os.path.join(work_dir, "state")).collect()
        assert [(r.icao24, r.longitude) for r in found] == [("a00001", -73.5)]
