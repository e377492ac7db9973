"""Publishing KPI rows into an external SQL database with one bulk upsert.

Instead of one statement per row, the rows are written in parallel by the
executors into a staging table over JDBC, and a single ``MERGE`` applies them
to the target inside one transaction on the driver's connection: either all
rows are applied or, on failure, the target is left as it was.  Matching rows
take the new measures and load time; new keys are inserted; other rows stay.

The statements use standard SQL ``MERGE``; the connection URL, driver and
credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_TABLE = "FLIGHT_KPIS"

CREATE_TARGET_SQL = """
CREATE TABLE {table} (
  WINDOW_START TIMESTAMP,
  ORIGIN_COUNTRY VARCHAR(100),
  TOTAL_FLIGHTS BIGINT,
  AVG_VELOCITY DOUBLE PRECISION,
  ON_GROUND BIGINT,
  LOAD_TIME TIMESTAMP
)
"""

MERGE_SQL = """
MERGE INTO {table} t
USING {staging} s
ON t.WINDOW_START = s.WINDOW_START AND t.ORIGIN_COUNTRY = s.ORIGIN_COUNTRY
WHEN MATCHED THEN UPDATE SET
  TOTAL_FLIGHTS = s.TOTAL_FLIGHTS,
  AVG_VELOCITY = s.AVG_VELOCITY,
  ON_GROUND = s.ON_GROUND,
  LOAD_TIME = s.LOAD_TIME
WHEN NOT MATCHED THEN INSERT
  (WINDOW_START, ORIGIN_COUNTRY, TOTAL_FLIGHTS, AVG_VELOCITY, ON_GROUND, LOAD_TIME)
  VALUES (s.WINDOW_START, s.ORIGIN_COUNTRY, s.TOTAL_FLIGHTS, s.AVG_VELOCITY, s.ON_GROUND, s.LOAD_TIME)
"""


def staging_rows(kpis: DataFrame) -> DataFrame:
    """KPI rows (one per key, with ``load_time``) in the external table's column names."""
    return kpis.select(
        F.col("window_start").cast("timestamp_ntz").alias("WINDOW_START"),
        F.col("origin_country").alias("ORIGIN_COUNTRY"),
        F.col("total_flights").alias("TOTAL_FLIGHTS"),
        F.col("avg_velocity").alias("AVG_VELOCITY"),
        F.col("on_ground").alias("ON_GROUND"),
        F.col("load_time").alias("LOAD_TIME"),
    )


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def publish_kpis(
    spark: SparkSession,
    kpis: DataFrame,
    url: str,
    properties: dict[str, str],
    table: str = TARGET_TABLE,
    staging: str | None = None,
) -> None:
    """Upsert ``kpis`` into ``table`` over JDBC: bulk staging write, then one MERGE."""
    staging = staging or f"{table}_STAGING"
    conn = _connection(spark, url, properties)
    try:
        if not _table_exists(conn, table):
            stmt = conn.createStatement()
            stmt.execute(CREATE_TARGET_SQL.format(table=table))
            stmt.close()
        staging_rows(kpis).write.mode("overwrite").option("truncate", "true").jdbc(
            url, staging, properties=properties
        )
        conn.setAutoCommit(False)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(MERGE_SQL.format(table=table, staging=staging))
            stmt.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
    finally:
        conn.close()


def read_published(spark: SparkSession, url: str, properties: dict[str, str], table: str = TARGET_TABLE) -> DataFrame:
    """The external table's rows with the KPI history's column names."""
    rows = spark.read.jdbc(url, table, properties=properties)
    return rows.select(
        F.col("WINDOW_START").cast("timestamp_ntz").alias("window_start"),
        F.col("ORIGIN_COUNTRY").alias("origin_country"),
        F.col("TOTAL_FLIGHTS").cast("bigint").alias("total_flights"),
        F.col("AVG_VELOCITY").cast("double").alias("avg_velocity"),
        F.col("ON_GROUND").cast("bigint").alias("on_ground"),
        F.col("LOAD_TIME").cast("timestamp_ntz").alias("load_time"),
    )
