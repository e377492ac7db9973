"""Streams end where the batch ends; plans keep their shape."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from skytally.operators import kpis as K
from skytally.operators import snapshots as S
from skytally.operators.proximity import EARTH_RADIUS_KM, proximity_groups
from skytally.plans import batch
from skytally.plans import snapshot_jobs
from skytally.sources import landing, tables
from tests import fixtures as X


def _history(rows):
    return {(r.window_start, r.origin_country): (r.total_flights, r.avg_velocity, r.on_ground) for r in rows}


def test_snapshot_measures_stay_in_the_jvm(spark, data_dir):
    df = snapshot_jobs.country_kpis(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ArrowEval" not in plan


def test_first_landings_read_no_payload(spark, data_dir):
    first = S.first_landings(tables.snapshots(spark, os.path.join(data_dir, "sf0.001")))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [snapshot_jobs.silver_rows, snapshot_jobs.country_kpis])
def test_payloads_are_scanned_and_parsed_once(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"ReadSchema: struct<[^>]*payload", plan)) == 1
    assert plan.count("from_json(") == 1


def test_documents_of_one_name_and_time_are_not_mixed(spark):
    # Both documents are made up for the test.
    first, second = X.vector("a00001", "Germany", 100.0, False), X.vector("a00002", "France", 200.0, False)
    rows = [X.landing(X.FILE_A, X.document([v])) for v in (first, first, second)]
    found = K.snapshot_country_kpis(X.landed(spark, rows).coalesce(1)).collect()
    assert [r.total_flights for r in found] == [1]
    silver = S.decoded_vectors(X.landed(spark, rows), ["origin_country"]).collect()
    assert [r.origin_country for r in silver] == [r.origin_country for r in found]


def _brute_force_groups(pdf, max_km=10.0, max_alt=300.0):
    import numpy as np

    n = len(pdf)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lat, lon, alt = (pdf[c].to_numpy(float) for c in ("latitude", "longitude", "baro_altitude"))
    for i in range(n):
        for j in range(i + 1, n):
            p1, p2 = np.radians(lat[i]), np.radians(lat[j])
            a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon[j] - lon[i]) / 2) ** 2
            d = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(min(1.0, a)))
            if d <= max_km and abs(alt[i] - alt[j]) <= max_alt:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), set()).add(pdf["icao24"].iloc[i])
    return sorted(tuple(sorted(g)) for g in groups.values() if len(g) >= 2)


def _made_up_positions(seed):
    import numpy as np

    rng = np.random.default_rng(seed)
    # Made-up positions clustered around two points, with some stragglers.
    lat = np.concatenate([50 + rng.normal(0, 0.05, 60), -20 + rng.normal(0, 0.08, 40), rng.uniform(-60, 60, 20)])
    lon = np.concatenate([8 + rng.normal(0, 0.05, 60), 150 + rng.normal(0, 0.08, 40), rng.uniform(-179, 179, 20)])
    alt = rng.choice([1000.0, 1200.0, 1500.0, 5000.0], size=len(lat))
    ids = [f"{i % 110:06x}" for i in range(len(lat))]
    rows = list(zip(ids, lat.tolist(), lon.tolist(), alt.tolist()))
    # A chain of 40 aircraft 9 km apart, listed in shuffled order, forms one long group.
    chain = [(f"c{i:05d}", 10.0, 20.0 + i * 9.0 / 111.195, 3000.0) for i in rng.permutation(40).tolist()]
    # Pairs across the antimeridian and at the poles are close too.
    edges = [("e00001", 0.0, 179.97, 800.0), ("e00002", 0.0, -179.97, 900.0),
             ("p00001", 89.99, 0.0, 700.0), ("p00002", 89.99, 180.0, 700.0)]
    return rows + chain + edges


def test_proximity_groups_match_brute_force(spark):
    import pandas as pd

    rows = []
    for n, stamp in enumerate(["20260201103005", "20260201110005"]):
        for icao, lat, lon, alt in _made_up_positions(n + 3):
            rows.append((f"landing/flights_{stamp}.json", icao, False, lat, lon, alt))
    first = "landing/flights_20260201103005.json"
    odd = [
        (first, "aaaaa1", False, 50.0, 8.0, 1000.0),
        (first, "aaaaa1", False, 50.0, 8.0, 1000.0),  # a repeated row
        (first, "aaaaa2", False, 50.0, 8.0, 1000.0),  # another aircraft at the same position
        (first, "bbbbb1", True, 50.0, 8.0, 1000.0),  # on the ground: never linked
        (first, None, False, 50.0, 8.0, 1000.0),
        (first, "", False, 50.0, 8.0, 1000.0),
        (first, "nnnnn1", False, float("nan"), 8.0, 1000.0),
        (first, "nnnnn2", False, float("nan"), 8.0, 1000.0),
        (first, "lllll1", False, None, 8.0, 1000.0),
        ("landing/not_stamped.json", "zzzzz1", False, 50.0, 8.0, 1000.0),
    ]
    rows += odd
    schema = "source_file string, icao24 string, on_ground boolean, latitude double, longitude double, baro_altitude double"
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.ingested_at, tuple(r.members), r.group_key, r.size) for r in proximity_groups(df).collect())

    want = []
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])
    nodes = pdf[~pdf.on_ground.astype(bool) & pdf.icao24.notna() & (pdf.icao24 != "")
                & pdf.latitude.notna() & pdf.source_file.str.contains("flights_")]
    for source, part in nodes.groupby("source_file"):
        stamp = pd.Timestamp(source.split("_")[1][:14]).to_pydatetime()
        for members in _brute_force_groups(part.reset_index(drop=True)):
            want.append((stamp, members, members[0], len(members)))
    assert got == sorted(want)
    assert any(len(m) == 40 for _, m, _, _ in got)
    assert any(m == ("e00001", "e00002") for _, m, _, _ in got)


def test_summary_split_adds_up(spark, data_dir):
    from skytally.plans import history_jobs

    tables_dir = os.path.join(data_dir, "sf0.001")
    split = {r.status: r["count"] for r in history_jobs.air_ground_split(spark, tables_dir).collect()}
    total = history_jobs.kpi_summary(spark, tables_dir).first().total_flights
    assert split["In Air"] + split["On Ground"] == total


def test_archive_matches_landed_measures_for_same_input(spark):
    landed = X.golden(spark, "A")
    rows = S.decoded_vectors(landed, K.MEASURE_FIELDS).withColumn(
        "source_file", F.lit(X.FILE_A)
    )
    from_archive = {r.origin_country: tuple(r)[2:] for r in K.archive_country_kpis(rows).collect()}
    from_landing = {r.origin_country: tuple(r)[2:] for r in K.snapshot_country_kpis(landed).collect()}
    assert from_archive == from_landing
