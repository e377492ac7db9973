"""Telling some landings apart from the others without moving their payloads.

A choice of landings, made from names and times alone, is turned into one bit
for each landing: 4 KB for every 32,768 rows of a file.  This table is
broadcast, and each row finds its bit where it is read.  For 100 million
documents that is some 12 MB.  A document that is a file of its own is listed
by its path, which Spark's file listing holds on the driver anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROWS = 8 * 4096


def _place(landings: DataFrame) -> tuple[Column, Column]:
    """The file of a landing and its row there, from its ``landing_id``."""
    landing_id, kind = F.col("landing_id"), landings.schema["landing_id"].dataType
    if isinstance(kind, T.StructType):
        return landing_id["file_path"], landing_id["row_index"]
    return (landing_id, F.lit(0)) if isinstance(kind, T.StringType) else (F.lit(""), landing_id)


def with_mark(landed: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """``landed`` with the boolean ``name``: whether ``chosen`` has the row's ``landing_id``."""
    whole_files = isinstance(landed.schema["landing_id"].dataType, T.StringType)
    file, row = _place(chosen)
    bits = F.lit(None).cast("binary") if whole_files else F.bitmap_construct_agg(F.col("_row") % _ROWS)
    table = chosen.select(file.alias("_file"), row.alias("_row")).groupBy("_file", F.floor(F.col("_row") / _ROWS).alias("_block")).agg(bits.alias("_bits"))
    file, row = _place(landed)
    place = row % _ROWS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.col("_table_file").isNotNull() & (F.lit(True) if whole_files else F.getbit(byte, (place % 8).cast("int")) == 1)
    table = F.broadcast(table.withColumnsRenamed({"_file": "_table_file", "_block": "_table_block"}))
    joined = landed.join(table, (file == F.col("_table_file")) & (F.floor(row / _ROWS) == F.col("_table_block")), "left")
    return joined.withColumn(name, F.coalesce(marked, F.lit(False))).drop("_table_file", "_table_block", "_bits")
