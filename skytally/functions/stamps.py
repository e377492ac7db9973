"""Column expressions for fetch stamps, reporting windows and run days.

A landed snapshot is identified by the UTC fetch time written into its file
name, ``flights_<yyyyMMddHHmmss>.json``.  Every time computed here is a
``TIMESTAMP_NTZ`` holding UTC, built with time-zone free arithmetic so that the
session time zone never changes a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last path segment of a stamped snapshot file: "flights_" + 14 digits + ".json".
STAMP_PATTERN = r"(?:^|/)flights_([0-9]{14})\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_text(source_file: Column | str) -> Column:
    """The 14 stamp digits of a stamped file name, or '' when there are none."""
    return F.regexp_extract(_col(source_file), STAMP_PATTERN, 1)


def ingested_at(source_file: Column | str) -> Column:
    """Fetch time read from the file name as yyyyMMddHHmmss UTC; NULL if unstamped.

    Digits that do not form a real date and time also give NULL, so such a
    name is treated as carrying no stamp.
    """
    s = stamp_text(source_file)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    # Second 60 would roll over to the next minute.
    return F.when((s != "") & (part(13, 2) < 60), stamp)


def window_start(ts: Column | str, minutes: int = 30, lag: int = 1) -> Column:
    """Start of the reporting window of a fetch time.

    The time is floored to a multiple of ``minutes`` counted from midnight and
    moved back ``lag`` windows: a scheduled run fetches just after its interval
    ends, so a fetch at 10:30:05 reports on the 10:00 window.
    """
    if minutes <= 0 or (24 * 60) % minutes != 0:
        raise ValueError("minutes must divide a day")
    t = _col(ts)
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    floored = minute_of_day - minute_of_day % minutes - lag * minutes
    midnight = t.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", floored, midnight)


def named_or_derived(named: dt.datetime | None, ts: Column | str, minutes: int = 30, lag: int = 1) -> Column:
    """The window that a run's caller named (UTC), or else the one that the fetch time reports on.

    A late or manual run can so be filed under the interval it belongs to.
    """
    return window_start(ts, minutes, lag) if named is None else F.lit(named).cast("timestamp_ntz")


def run_date(window: Column | str) -> Column:
    """The run day of a window: the date of its start."""
    return _col(window).cast("date")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a UTC TIMESTAMP_NTZ."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
