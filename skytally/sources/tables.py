"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.landing import with_row_ids

SNAPSHOTS = "snapshots"
STATE_VECTORS = "state_vectors"
KPI_HISTORY = "kpi_history"
SILVER_EXPORTS = "silver_exports"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents: ``source_file``, ``payload``, ``landed_at`` and a ``landing_id`` for each row."""
    return with_row_ids(load(spark, root, SNAPSHOTS))


def state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The archive of decoded state vectors."""
    return load(spark, root, STATE_VECTORS)


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The existing KPI table: six public columns."""
    return load(spark, root, KPI_HISTORY)


def silver_exports(spark: SparkSession, root: str) -> DataFrame:
    """Legacy daily silver CSV files: ``source_file`` and the whole ``content``."""
    return load(spark, root, SILVER_EXPORTS)
