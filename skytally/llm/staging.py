"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.workspace import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and gives Spark the table's real
    size, so that it broadcasts a join side only when that is small.
    """
    spark = df.sparkSession
    folder = f"{new_run_folder(spark, job)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(table: DataFrame) -> DataFrame:
    """A table read from Parquet files with a number for each row, ``_row``, made of its file and its place there.

    Another read gives the same numbers, so no numbered copy needs to be kept.
    """
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(row._file for row in rows.select("_file").distinct().collect())
    numbers = table.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    row = F.shiftleft("_number", 40) + F.col("_place")
    return rows.join(F.broadcast(numbers), "_file").select(*table.columns, row.alias("_row"))


def without_rejected(docs: DataFrame, reject: Callable[[DataFrame], DataFrame], job: str) -> DataFrame:
    """``docs`` without the rows that ``reject`` returns.

    ``reject`` sees the texts under a ``doc_id`` that numbers the rows, so documents
    that share an id, or have none, are judged one by one.  Documents that are not
    ``numbered`` yet are written out once with a number.
    """
    rows = docs if "_row" in docs.columns else stored(docs.withColumn("_row", F.monotonically_increasing_id()), job)
    rejected = stored(reject(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_rejected")), job)
    return rows.join(rejected, F.col("_row") == F.col("_rejected"), "left_anti").drop("_row")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


def small_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``limit`` bytes in each.

    A single longer value makes a batch of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
