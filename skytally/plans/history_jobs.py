"""Jobs over the KPI history table: dashboard reports and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions import stamps
from skytally.operators import forecast
from skytally.operators import history as H
from skytally.operators import reports as R
from skytally.schemas import KPI_COLUMNS
from skytally.sources import tables


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over the whole KPI history."""
    return R.summary(tables.kpi_history(spark, root))


def air_ground_split(spark: SparkSession, root: str) -> DataFrame:
    """All counted aircraft split into in the air and on the ground."""
    return R.air_ground(tables.kpi_history(spark, root))


def history_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    """The whole history, busiest rows first, with their position."""
    return R.by_traffic(tables.kpi_history(spark, root)).select("row_no", *KPI_COLUMNS)


def top_rows_by_traffic(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The dashboard's top list: the ``n`` busiest rows."""
    return R.top_rows(tables.kpi_history(spark, root), n).select("row_no", *KPI_COLUMNS)


def top_country_totals(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The bar chart's data: the top rows summed per country, smallest first."""
    return R.top_country_totals(tables.kpi_history(spark, root), n)


def search_country(spark: SparkSession, root: str, pattern: str = "united") -> DataFrame:
    """History rows whose country matches ``pattern``, ignoring case."""
    return R.search_country(tables.kpi_history(spark, root), pattern).select(*KPI_COLUMNS)


def search_summary(spark: SparkSession, root: str, pattern: str = "united") -> DataFrame:
    """Headline figures over the rows whose country matches ``pattern``."""
    return R.summary(R.search_country(tables.kpi_history(spark, root), pattern))


def format_summary(spark: SparkSession, root: str) -> DataFrame:
    """The four headline figures as display text."""
    return R.format_summary(R.summary(tables.kpi_history(spark, root)))


def summary_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures for each window."""
    return R.summary_by(tables.kpi_history(spark, root), "window_start")


def summary_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures for each run day."""
    kpis = tables.kpi_history(spark, root)
    return R.summary_by(kpis, stamps.run_date("window_start").alias("run_date"))


def top_rows_per_window(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` busiest countries of each window."""
    return H.top_per_window(tables.kpi_history(spark, root), n)


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Flights, grounded aircraft and windows per day and country."""
    return H.daily_totals(tables.kpi_history(spark, root))


def country_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Each country's share of all counted flights."""
    return H.traffic_share(tables.kpi_history(spark, root))


def kpi_history_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Window and country keys holding more than one row."""
    return H.duplicate_keys(tables.kpi_history(spark, root))


def kpi_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Windows with no row between the first and last loaded window."""
    return H.gaps(tables.kpi_history(spark, root))


def kpi_country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country names that differ only by case or surrounding spaces."""
    return H.country_name_variants(tables.kpi_history(spark, root))


def traffic_forecast(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each country's flights per window for the day after the history ends."""
    return forecast.next_day_forecast(tables.kpi_history(spark, root), days)


def detail_table(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """The dashboard's detail table as text, after an optional country search."""
    return R.format_detail(R.search_country(tables.kpi_history(spark, root), pattern))



# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their own names.

KPI_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
  CAST(count(DISTINCT coalesce(origin_country, chr(0) || 'null')) AS BIGINT) AS total_countries,
  avg(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity)) AS avg_global_velocity,
  CAST(coalesce(sum(on_ground), 0) AS BIGINT) AS total_on_ground
FROM kpi_history
"""

AIR_GROUND_SPLIT_SQL = """
WITH t AS (SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS f,
                  CAST(coalesce(sum(on_ground), 0) AS BIGINT) AS g FROM kpi_history)
SELECT 'In Air' AS status, f - g AS count FROM t
UNION ALL SELECT 'On Ground' AS status, g AS count FROM t
"""

HISTORY_BY_TRAFFIC_SQL = """
SELECT row_number() OVER (ORDER BY total_flights DESC, window_start DESC, origin_country ASC) AS row_no,
  window_start, origin_country, total_flights, avg_velocity, on_ground, load_time
FROM kpi_history
"""

TOP_ROWS_BY_TRAFFIC_SQL = """
SELECT row_number() OVER (ORDER BY total_flights DESC, window_start DESC, origin_country ASC) AS row_no,
  window_start, origin_country, total_flights, avg_velocity, on_ground, load_time
FROM kpi_history ORDER BY total_flights DESC, window_start DESC, origin_country ASC LIMIT 15
"""

TOP_COUNTRY_TOTALS_SQL = """
WITH top AS (SELECT * FROM kpi_history ORDER BY total_flights DESC, window_start DESC, origin_country ASC LIMIT 15),
per AS (SELECT origin_country, CAST(sum(total_flights) AS BIGINT) AS total_flights FROM top GROUP BY 1)
SELECT origin_country, total_flights,
  CAST(row_number() OVER (ORDER BY total_flights, origin_country) AS INTEGER) AS bar_order FROM per
"""

SEARCH_COUNTRY_SQL = """
SELECT * FROM kpi_history WHERE regexp_matches(origin_country, 'united', 'i')
"""

SEARCH_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
  CAST(count(DISTINCT origin_country) AS BIGINT) AS total_countries,
  avg(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity)) AS avg_global_velocity,
  CAST(coalesce(sum(on_ground), 0) AS BIGINT) AS total_on_ground
FROM kpi_history WHERE regexp_matches(origin_country, 'united', 'i')
"""

SUMMARY_PER_WINDOW_SQL = """
SELECT window_start, CAST(sum(total_flights) AS BIGINT) AS total_flights,
  CAST(count(DISTINCT origin_country) AS BIGINT) AS total_countries,
  avg(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity)) AS avg_global_velocity,
  CAST(sum(on_ground) AS BIGINT) AS total_on_ground
FROM kpi_history GROUP BY window_start
"""

SUMMARY_PER_DAY_SQL = """
SELECT CAST(window_start AS DATE) AS run_date, CAST(sum(total_flights) AS BIGINT) AS total_flights,
  CAST(count(DISTINCT origin_country) AS BIGINT) AS total_countries,
  avg(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity)) AS avg_global_velocity,
  CAST(sum(on_ground) AS BIGINT) AS total_on_ground
FROM kpi_history GROUP BY 1
"""

COUNTRY_DAILY_TOTALS_SQL = """
SELECT CAST(window_start AS DATE) AS run_date, origin_country,
  CAST(sum(total_flights) AS BIGINT) AS total_flights, CAST(sum(on_ground) AS BIGINT) AS on_ground,
  CAST(count(DISTINCT window_start) AS BIGINT) AS windows
FROM kpi_history GROUP BY 1, 2
"""

COUNTRY_TRAFFIC_SHARE_SQL = """
WITH per AS (SELECT origin_country, CAST(sum(total_flights) AS BIGINT) AS total_flights FROM kpi_history GROUP BY 1),
g AS (SELECT sum(total_flights) AS grand FROM kpi_history)
SELECT origin_country, total_flights,
  CASE WHEN grand <> 0 THEN total_flights / grand END AS share FROM per, g
"""

KPI_HISTORY_DUPLICATE_KEYS_SQL = """
SELECT window_start, origin_country, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (total_flights, avg_velocity, on_ground)) AS BIGINT) AS versions,
  min(load_time) AS first_load, max(load_time) AS last_load
FROM kpi_history GROUP BY 1, 2 HAVING count(*) >= 2
"""

KPI_HISTORY_GAPS_SQL = """
WITH b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM kpi_history),
s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS window_start FROM b WHERE lo IS NOT NULL)
SELECT window_start FROM s WHERE window_start NOT IN (SELECT window_start FROM kpi_history)
"""

TOP_ROWS_PER_WINDOW_SQL = """
SELECT window_start, CAST(rank AS INTEGER) AS rank, origin_country, total_flights, avg_velocity, on_ground FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total_flights DESC, origin_country) AS rank
  FROM kpi_history) WHERE rank <= 3
"""

FORMAT_SUMMARY_SQL = """
SELECT format('{:,}', CAST(coalesce(sum(total_flights), 0) AS BIGINT)) AS total_active_flights,
  CAST(count(DISTINCT origin_country) AS VARCHAR) AS active_countries,
  CASE WHEN count(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity)) > 0 THEN
    format('{:.1f}', avg(avg_velocity) FILTER (WHERE NOT isnan(avg_velocity))) || ' m/s' END AS avg_aircraft_speed,
  format('{:,}', CAST(coalesce(sum(on_ground), 0) AS BIGINT)) AS total_aircraft_on_ground
FROM kpi_history
"""
