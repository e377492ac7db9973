"""A next-day forecast of each country's flights per window.

The forecast for a window of the next day is the mean of the country's
flights in the same 30-minute slot of the day over the last ``days`` days that
have any row of that country (one row per window, the most recently written), so
a country that has not been seen lately is forecast from its older history.  A
slot with no observation falls back to the country's mean over all slots.
Everything is an aggregation on the executors; the only rows generated are
the 48 slots of the next day for each country seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators import history as H

SLOTS_PER_DAY = 48


def next_day_forecast(kpis: DataFrame, days: int = 7) -> DataFrame:
    latest = H.dedupe(kpis)
    last_day = latest.agg(F.max("window_start").cast("date")).scalar()
    seen = latest.groupBy(F.col("origin_country").alias("_country")).agg(F.max("window_start").cast("date").alias("_last_day"))
    recent = latest.join(seen, F.col("origin_country") == F.col("_country")).where(
        F.col("window_start") >= F.date_sub("_last_day", days - 1).cast("timestamp_ntz")
    )
    slot = ((F.hour("window_start") * 60 + F.minute("window_start")) / 30).cast("int")
    per_slot = recent.groupBy("origin_country", slot.alias("slot")).agg(
        F.avg("total_flights").alias("slot_mean"), F.count(F.lit(1)).alias("observations")
    )
    per_country = recent.groupBy("origin_country").agg(F.avg("total_flights").alias("country_mean"))
    grid = per_country.select(
        "origin_country", "country_mean", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot")
    )
    next_day = F.date_add(last_day, 1).cast("timestamp_ntz")
    joined = grid.join(per_slot, ["origin_country", "slot"], "left")
    return joined.select(
        F.timestamp_add("MINUTE", F.col("slot") * 30, next_day).alias("window_start"),
        "origin_country",
        F.coalesce(F.col("slot_mean"), F.col("country_mean")).alias("forecast_flights"),
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
    )
