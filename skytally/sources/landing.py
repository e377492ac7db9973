"""Reading snapshot documents from a landing folder, as a batch or a stream.

Each landed file is one JSON document.  A file becomes one row with its path
as ``source_file``, its whole text as ``payload`` and its modification time
as ``landed_at`` (UTC), the same shape as the ``snapshots`` table.  Every row
has a ``landing_id`` of its own, by which exact repeats are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import LANDED


def _shape(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("payload"),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        ).alias("landed_at"),
        F.col("_metadata.file_path").alias("landing_id"),
    )


def read_landing(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON documents under ``path`` as rows of ``source_file, payload, landed_at``.

    Files under any name are read, so that those without a fetch stamp can be
    listed and kept aside.  With ``streaming=True`` new files are picked up as they land, oldest first.
    """
    if streaming:
        reader = spark.readStream.format("text").option("wholetext", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.load(path)
    else:
        raw = (
            spark.read.format("text")
            .option("wholetext", True)
            .option("recursiveFileLookup", True)
            .load(path)
        )
    return _shape(raw)


def with_row_ids(table: DataFrame) -> DataFrame:
    """Rows read from Parquet files, each with its file and place in it as ``landing_id``."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return table.select("*", place.alias("landing_id"))


def read_landed_table(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed documents kept as Parquet files of ``source_file, payload, landed_at``."""
    if streaming:
        reader = spark.readStream.schema(LANDED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return with_row_ids(reader.parquet(path))
    return with_row_ids(spark.read.schema(LANDED).parquet(path))
