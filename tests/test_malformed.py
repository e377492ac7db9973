"""Verdicts for malformed snapshots, and decoding of odd values."""

from __future__ import annotations

import json

import pytest
from skytally.operators import snapshots as S
from tests import fixtures as X

SHORT = X.EXAMPLE_VECTOR[:16]
LONG = X.EXAMPLE_VECTOR + [1]


@pytest.mark.parametrize(
    "payload,verdict,n_vectors,max_width",
    [
        ('{"time": 1, "states": [["a", ', "invalid_json", None, None),
        ("", "invalid_json", None, None),
        ("[1, 2]", "invalid_json", None, None),
        ('{"states": []} x', "invalid_json", None, None),
        ('{"states": []} {"states": []}', "invalid_json", None, None),
        ('{"time": NaN}', "invalid_json", None, None),
        ("{'time': 1}", "invalid_json", None, None),
        ('{"states": [1, 2]}', "bad_width", 2, None),
        ('{"time": 1}', "no_states", None, None),
        ('{"time": 1, "states": null}', "no_states", None, None),
        ('{"time": 1, "states": []}', "no_states", 0, None),
        (json.dumps({"states": [SHORT, SHORT]}), "bad_width", 2, 16),
        (json.dumps({"states": [X.EXAMPLE_VECTOR, LONG]}), "bad_width", 2, 18),
        (json.dumps({"states": [SHORT, X.EXAMPLE_VECTOR]}), "ok", 2, 17),
    ],
)
def test_verdicts(spark, payload, verdict, n_vectors, max_width):
    landed = X.landed(spark, [X.landing(X.FILE_A, payload)])
    row = S.snapshot_verdicts(landed).first()
    assert (row.verdict, row.n_vectors, row.max_width) == (verdict, n_vectors, max_width)


def test_short_vectors_are_padded_and_wrong_types_are_null(spark):
    odd = list(X.EXAMPLE_VECTOR)
    odd[3] = "1767263400"  # a number sent as text
    odd[9] = "fast"
    odd[8] = 1
    doc = json.dumps({"states": [SHORT, odd]})
    rows = S.decoded_vectors(X.landed(spark, [X.landing(X.FILE_A, doc)])).orderBy("position").collect()
    assert rows[0].position_source is None and rows[0].spi is False
    assert rows[1].time_position is None and rows[1].velocity is None and rows[1].on_ground is None
    assert rows[1].sensors == [1, 2] and rows[1].geo_altitude == 9100.5


def test_text_view_keeps_values_as_written(spark):
    values = '"a\\u00fcb", 1, 9000.0, true, null, [1,2], "  x "' + ", 0" * 10
    doc = '{"states": [[' + values + ']]}'
    rows = S.text_vectors(X.landed(spark, [X.landing(X.FILE_A, doc)])).collect()
    assert rows[0].vector == ["aüb", "1", "9000.0", "true", None, "[1,2]", "  x "] + ["0"] * 10


@pytest.mark.parametrize("sensors,expected", [([1, 2], [1, 2]), (["1", "2"], None), ([1, 2.5], None), ([True], None), ([], [])])
def test_sensors_are_whole_numbers(spark, sensors, expected):
    vector = list(X.EXAMPLE_VECTOR)
    vector[12] = sensors
    row = S.decoded_vectors(X.landed(spark, [X.landing(X.FILE_A, json.dumps({"states": [vector]}))])).first()
    assert row.sensors == expected
