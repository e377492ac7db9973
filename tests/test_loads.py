"""Strict loads, loads under a named window, and landings that arrive out of order, over documents made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from skytally.plans import load_jobs
from skytally.sources import landing
from tests import fixtures as X
from tests.helpers import duck_rows, same_rows

BAD = X.landing("landing/flights_20260101101500.json", '{"time": 1, "states": []}')
NAMED = dt.datetime(2026, 1, 3, 6)


def test_named_load_of_a_whole_feed(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    found = load_jobs.kpi_load_named_window(spark, tables_dir).drop("load_time").collect()
    assert not same_rows([tuple(r) for r in found], duck_rows(tables_dir, load_jobs.KPI_LOAD_NAMED_WINDOW_SQL))
