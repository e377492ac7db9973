"""Dashboard reports over the KPI history.

Every report reads all windows and counts repeated rows each time, as the
dashboard does.  Results are aggregated on the executors; only the small
report rows reach the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.ranking import with_row_number

def traffic_order() -> list[Column]:
    """Sort order of the dashboard's top list, with ties broken so it repeats."""
    return [
        F.col("total_flights").desc(),
        F.col("window_start").desc(),
        F.col("origin_country").asc(),
    ]


def _usable_speed() -> Column:
    return F.when(~F.isnan("avg_velocity"), F.col("avg_velocity"))


def summary_measures() -> list[Column]:
    """The four headline figures as aggregate expressions."""
    return [
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("total_flights"),
        F.count_distinct(F.struct("origin_country")).alias("total_countries"),
        F.avg(_usable_speed()).alias("avg_global_velocity"),
        F.coalesce(F.sum("on_ground"), F.lit(0)).cast("bigint").alias("total_on_ground"),
    ]


def summary(kpis: DataFrame) -> DataFrame:
    """Flights, distinct countries, unweighted mean speed and grounded aircraft."""
    return kpis.agg(*summary_measures())


def summary_by(kpis: DataFrame, *keys: Column | str) -> DataFrame:
    """The headline figures per group, e.g. per window or per day."""
    return kpis.groupBy(*keys).agg(*summary_measures())


def air_ground(kpis: DataFrame) -> DataFrame:
    """Two rows: aircraft in the air and on the ground over the whole history.

    In Air is flights minus grounded and is not clipped at zero.
    """
    totals = kpis.agg(
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce(F.sum("on_ground"), F.lit(0)).cast("bigint").alias("grounded"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("In Air").alias("status"), (F.col("flights") - F.col("grounded")).alias("count")),
                F.struct(F.lit("On Ground").alias("status"), F.col("grounded").alias("count")),
            )
        )
    )


def by_traffic(kpis: DataFrame) -> DataFrame:
    """The whole history, busiest rows first, numbered by ``row_no``."""
    return with_row_number(kpis, traffic_order(), "row_no")


def top_rows(kpis: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of the traffic order, numbered from 1."""
    top = kpis.orderBy(*traffic_order()).limit(n)
    return with_row_number(top, traffic_order(), "row_no")


def top_country_totals(kpis: DataFrame, n: int = 15) -> DataFrame:
    """The top list's rows summed per country, smallest total first (``bar_order``)."""
    top = kpis.orderBy(*traffic_order()).limit(n)
    per_country = top.groupBy("origin_country").agg(
        F.sum("total_flights").cast("bigint").alias("total_flights")
    )
    numbered = with_row_number(
        per_country, [F.col("total_flights").asc(), F.col("origin_country").asc()], "bar_order"
    )
    return numbered.select(
        "origin_country", "total_flights", F.col("bar_order").cast("int").alias("bar_order")
    )


def country_pattern(pattern: str) -> str:
    """A Java regular expression matching ``pattern`` anywhere, ignoring case by Unicode rules."""
    return "(?iU)" + pattern


def search_country(kpis: DataFrame, pattern: str = "united") -> DataFrame:
    """Rows whose country contains a match of ``pattern``; an empty pattern keeps all.

    The pattern is a regular expression.  A null country never matches, and an
    invalid pattern raises an error when the result is computed.
    """
    if not pattern:
        return kpis
    return kpis.where(F.col("origin_country").rlike(country_pattern(pattern)))


def format_summary(summary_row: DataFrame) -> DataFrame:
    """The four headline figures as display text.

    Counts get a comma every three digits; the mean speed is rounded half to
    even from its binary value to one decimal and followed by `` m/s``.
    """
    return summary_row.select(
        F.format_number("total_flights", 0).alias("total_active_flights"),
        F.col("total_countries").cast("string").alias("active_countries"),
        F.when(
            F.col("avg_global_velocity").isNotNull(),
            F.concat(F.call_function("format_number", F.col("avg_global_velocity"), F.lit("0.0")), F.lit(" m/s")),
        ).alias("avg_aircraft_speed"),
        F.format_number("total_on_ground", 0).alias("total_aircraft_on_ground"),
    )


def format_detail(kpis: DataFrame) -> DataFrame:
    """The detail table as displayed: relabelled columns, speed to two decimals."""
    return kpis.select(
        F.col("window_start").alias("Window Start"),
        F.col("origin_country").alias("Origin Country"),
        F.col("total_flights").cast("string").alias("Total Flights"),
        F.when(
            ~F.isnan("avg_velocity"),
            F.call_function("format_number", F.col("avg_velocity"), F.lit("0.00")),
        ).alias("Avg Speed (m/s)"),
        F.col("on_ground").cast("string").alias("On Ground"),
        F.col("load_time").alias("Last Synchronized"),
    )
