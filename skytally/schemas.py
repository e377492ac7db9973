"""Table schemas and the layout of a state vector."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 positions of a state vector, in order, with the type each decodes to.
VECTOR_FIELDS: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("baro_altitude", "double"),
    ("on_ground", "boolean"),
    ("velocity", "double"),
    ("true_track", "double"),
    ("vertical_rate", "double"),
    ("sensors", "array<int>"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
]

VECTOR_POSITION = {name: i for i, (name, _) in enumerate(VECTOR_FIELDS)}

# The four columns kept in silver, in export order.
SILVER_COLUMNS = ["icao24", "origin_country", "velocity", "on_ground"]

# Landed snapshot documents, as they reach the landing area.
LANDED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# The daily silver CSV files.
SILVER_CSV = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
    ]
)

# The daily gold CSV files.
GOLD_CSV = T.StructType(
    [
        T.StructField("origin_country", T.StringType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("avg_velocity", T.DoubleType()),
        T.StructField("on_ground", T.LongType()),
    ]
)

# The public columns of the KPI history, in order.
KPI_COLUMNS = [
    "window_start",
    "origin_country",
    "total_flights",
    "avg_velocity",
    "on_ground",
    "load_time",
]

KPI_MEASURES = ["total_flights", "avg_velocity", "on_ground"]

KPI = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("avg_velocity", T.DoubleType()),
        T.StructField("on_ground", T.LongType()),
        T.StructField("load_time", T.TimestampNTZType()),
    ]
)

# Stored KPI rows also carry the fetch time of the snapshot that wrote them,
# so that an older snapshot never replaces a newer one, and the run day as
# the partition column.
KPI_STORED = T.StructType(
    list(KPI.fields)
    + [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("run_date", T.DateType()),
    ]
)

# Longest country name the KPI table accepts.
COUNTRY_MAX_CHARS = 100
