"""Small landed snapshots built by the tests.

The aircraft, countries and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import LANDED

# A complete 17-value state vector; tests override positions 0, 2, 8 and 9.
EXAMPLE_VECTOR = [
    "a00001", "TST1    ", "United States", 1767263400, 1767263404, -73.5, 40.25, 9000.0,
    False, 200.0, 90.0, 0, [1, 2], 9100.5, "0123", False, 0,
]


def vector(icao24, country, velocity, on_ground) -> list:
    v = list(EXAMPLE_VECTOR)
    v[0], v[2], v[9], v[8] = icao24, country, velocity, on_ground
    return v


def document(vectors: list, time: int = 1767263405) -> str:
    return json.dumps({"time": time, "states": vectors})


# The golden scenario: a first load (A), a rerun of its window (B) and a fetch
# just after midnight that reports on the day before (C).
SNAPSHOT_A = [
    vector("a00001", "United States", 200.0, False),
    vector("a00002", "United States", 250.0, False),
    vector("a00003", "United States", 0.0, True),
    vector("a00001", "United States", None, False),
    vector("3c0001", "Germany", 220.5, False),
    vector(None, "Germany", 9.5, True),
    vector("4b8001", "Türkiye", None, True),
    vector("000123", "Korea, Republic of", 100.0, False),
    vector("4e1234", "", 150.0, False),
    vector("ffffff", None, 160.0, False),
]
SNAPSHOT_B = [
    vector("a00001", "United States", 210.0, False),
    vector("a00002", "United States", 230.0, False),
    vector("3c0001", "Germany", None, True),
    vector("390001", "France", 180.0, False),
]
SNAPSHOT_C = [
    vector("a00001", "United States", 240.0, False),
    vector("a00002", "United States", 260.0, False),
    vector("a00003", "United States", 10.0, True),
]

FILE_A = "landing/flights_20260101103005.json"
FILE_B = "landing/flights_20260101104500.json"
FILE_C = "landing/flights_20260102000005.json"


def landing(source_file: str, payload: str, delay_seconds: int = 3) -> tuple:
    stamp = dt.datetime.strptime(source_file.rsplit("_", 1)[1][:14], "%Y%m%d%H%M%S")
    return (source_file, payload, stamp + dt.timedelta(seconds=delay_seconds))


def landed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LANDED).withColumn("landing_id", F.monotonically_increasing_id())


def golden(spark: SparkSession, order: str = "ABC") -> DataFrame:
    docs = {"A": (FILE_A, SNAPSHOT_A), "B": (FILE_B, SNAPSHOT_B), "C": (FILE_C, SNAPSHOT_C)}
    return landed(spark, [landing(f, document(v)) for f, v in (docs[k] for k in order)])


EXPECTED_GOLD_A = {
    "Germany": (1, 115.0, 1, 220.5),
    "Korea, Republic of": (1, 100.0, 0, 100.0),
    "Türkiye": (1, None, 1, None),
    "United States": (4, 150.0, 1, 225.0),
}

W10 = dt.datetime(2026, 1, 1, 10, 0)
W2330 = dt.datetime(2026, 1, 1, 23, 30)

EXPECTED_HISTORY = {
    (W10, "France"): (1, 180.0, 0),
    (W10, "Germany"): (1, None, 1),
    (W10, "Korea, Republic of"): (1, 100.0, 0),
    (W10, "Türkiye"): (1, None, 1),
    (W10, "United States"): (2, 220.0, 0),
    (W2330, "United States"): (3, 170.0, 1),
}
