"""The archive of decoded state vectors: adding newly landed snapshots, and compacting it.

A compacted archive lies in a folder of versions.  A small file names the
current one and is replaced in one step, so a run cut short changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions import payload as P
from skytally.functions import stamps
from skytally.operators import snapshots as S
from skytally.plans import storage


def new_vectors(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Every vector of the valid snapshots whose fetch stamp ``archived`` lacks, in the archive's columns.

    Stamps are compared before payloads are parsed, and only the stamps travel.
    """
    never_earlier = F.lit(None).cast("timestamp_ntz").alias("landed_at")
    known = archived.select(stamps.ingested_at("source_file").alias("ingested_at"), never_earlier, "source_file").distinct()
    # The time is read before the vectors are listed, or each would carry its whole document along.
    judged = S.judged(S.first_landing_documents(landed, known)).withColumn("snapshot_time", P.envelope_time(F.col("doc")))
    rows = S.vectors(judged, "source_file", "snapshot_time")
    name = F.concat(F.lit("archive/"), F.substring_index("source_file", "/", -1))
    return rows.select(name.alias("source_file"), "snapshot_time", *S.decoded_fields())


def append_vectors(spark: SparkSession, landed: DataFrame, archived: DataFrame, path: str) -> DataFrame:
    """Append the new vectors of ``landed`` to the archive's growing part in ``path``; return the whole archive.

    ``archived`` is the part kept elsewhere, which stays as it is.  A second run adds nothing.
    """
    columns = archived.columns

    def whole() -> DataFrame:
        if not storage.exists(spark, path):
            return archived
        return archived.unionByName(spark.read.schema(archived.schema).parquet(path))

    new_vectors(landed, whole()).select(*columns).write.mode("append").parquet(path)
    return whole()


def _named(path: str) -> str:
    return f"{path.rstrip('/')}/_current"


def compact_vectors(spark: SparkSession, archived: DataFrame, path: str) -> DataFrame:
    """Write ``archived`` to ``path`` without repeated rows, in few files per fetch day; return the archive there.

    Rows are the same only if all columns agree.  The rows of a document lie together, so one
    shuffle both finds the repeated ones and sorts documents into days.
    """
    rows = archived.withColumn("ingest_date", stamps.ingested_at("source_file").cast("date"))
    version = uuid.uuid4().hex
    rows.repartitionByRange("ingest_date", "source_file").distinct().write.partitionBy("ingest_date").parquet(f"{path.rstrip('/')}/{version}")
    note = f"{_named(path)}-{version}"
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(note)
    (written,) = storage.list_files(spark, note, ".txt")
    storage.replace_file(spark, written, _named(path))
    storage.remove_own_folder(spark, note)
    return read_compacted(spark, path, archived.schema)


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of the compacted archive in ``path``."""
    version = storage.read_text(spark, _named(path)).strip()
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{version}").select(*schema.fieldNames())
