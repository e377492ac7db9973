"""Structured Streaming versions of the load and its by-products.

Every stream reads landed documents (``source_file, payload, landed_at``) and
hands each micro-batch to the same idempotent body as the batch jobs through
``foreachBatch``.  The streaming checkpoint records which landed files were
processed, and each sink skips what it already holds, so a restart neither
loses nor repeats a file and a replayed batch changes nothing (apart from
the load time of rewritten KPI rows).

No streaming state is needed for the measures: a snapshot lands whole, so its
per-country measures are complete within one micro-batch.  Only the latest row
of each country or aircraft is kept as state, by streams that follow the tables
which others write.

Triggers: ``available_now=True`` processes what has landed and stops;
otherwise the stream runs every ``interval`` (30 minutes by default, the
feed's fetch period).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions import stamps
from skytally.operators import kpis as K
from skytally.operators import snapshots as S
from skytally.plans import batch, bronze, kpi_table, storage
from skytally.plans.workspace import checkpoint_root

FETCH_INTERVAL = "30 minutes"


def _start(
    landed_stream: DataFrame,
    body: Callable[[SparkSession, DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    def run(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        checkpoint_root(spark)
        batch_df = S.identified(batch_df)
        batch_df.persist()
        try:
            body(spark, batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = landed_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_kpi_load(
    landed_stream: DataFrame,
    layout: batch.Layout,
    checkpoint: str,
    available_now: bool = False,
    interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Run the full KPI load (archive, quarantine, KPI upsert, daily files) per micro-batch."""
    return _start(
        landed_stream,
        lambda spark, df, _: batch.load(spark, df, layout),
        checkpoint,
        available_now,
        interval,
    )


def start_bronze(
    landed_stream: DataFrame, archive: str, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Archive each stamp's first landing as it arrives."""
    return _start(
        landed_stream,
        lambda spark, df, _: bronze.archive_landings(spark, df, archive),
        checkpoint,
        available_now,
        interval,
    )


def start_validation(
    landed_stream: DataFrame, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Judge each landed file name once; unusable ones are kept aside, valid ones go on to the KPI table."""
    return _start(
        landed_stream,
        lambda spark, df, _: batch.load_kpis(spark, df, layout),
        checkpoint,
        available_now,
        interval,
    )


# Per-snapshot country measures, appended once per (ingested_at, origin_country).


def _snapshot_kpis_of_batch(spark: SparkSession, df: DataFrame, layout: batch.Layout) -> DataFrame:
    days = bronze.archive_landings(spark, df, layout.archive)
    if not days:
        return spark.createDataFrame([], "ingested_at timestamp_ntz, origin_country string, "
                                         "total_flights bigint, avg_velocity double, on_ground bigint")
    current = batch.archived_as_landed(spark, layout, df, days)
    return K.snapshot_country_kpis(current, once=True)


def snapshot_kpis_path(layout: batch.Layout) -> str:
    return f"{layout.root.rstrip('/')}/snapshot_kpis"


def read_snapshot_kpis(spark: SparkSession, layout: batch.Layout) -> DataFrame:
    path = snapshot_kpis_path(layout)
    schema = ("ingested_at timestamp_ntz, origin_country string, total_flights bigint, "
              "avg_velocity double, on_ground bigint, ingest_date date")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def not_stored(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Of the per-snapshot measures ``rows``, those whose snapshot and country ``known`` lacks.

    The stored measures grow with the table, so they are sorted and merged on the executors, never broadcast.
    """
    key = ["ingested_at", "origin_country"]
    return rows.join(known.select(*key).hint("merge"), key, "left_anti")


def append_snapshot_kpis(spark: SparkSession, rows: DataFrame, layout: batch.Layout) -> None:
    """Append per-snapshot country measures not yet stored."""
    rows = rows.withColumn("ingest_date", F.col("ingested_at").cast("date")).checkpoint()
    days = [r.d for r in rows.select(F.col("ingest_date").alias("d")).distinct().collect()]
    if not days:
        return
    known = read_snapshot_kpis(spark, layout).where(F.col("ingest_date").isin(days))
    not_stored(rows, known).write.mode("append").partitionBy("ingest_date").parquet(snapshot_kpis_path(layout))


def start_country_kpis(
    landed_stream: DataFrame, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Emit each valid snapshot's per-country measures as soon as it lands."""

    def body(spark: SparkSession, df: DataFrame, _: int) -> None:
        append_snapshot_kpis(spark, _snapshot_kpis_of_batch(spark, df, layout), layout)

    return _start(landed_stream, body, checkpoint, available_now, interval)


# Latest rows per key.  They are Spark's own streaming state: a micro-batch changes the keys it
# has rows for, and Spark clears old versions of the state.


def _start_latest(
    spark: SparkSession, source: str, schema: str, key: str, order: list[str],
    checkpoint: str, available_now: bool, interval: str,
) -> StreamingQuery:
    """Keep, per ``key``, the greatest row in ``order`` of the files that arrive in ``source``."""
    if not storage.exists(spark, source):
        spark.createDataFrame([], schema).write.mode("append").parquet(source)
    rows = spark.readStream.schema(schema).parquet(source)
    values = F.struct(*(c for c in rows.columns if c != key))
    latest = rows.groupBy(key).agg(F.max_by(values, F.struct(*order)))
    writer = latest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _read_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows that a ``_start_latest`` stream holds."""
    state = spark.read.format("statestore").load(checkpoint)
    row = state.schema["value"].dataType.fieldNames()[0]  # beside it lies what it was ordered by
    return state.select("key.*", f"value.{row}.*")


SNAPSHOT_KPIS_SCHEMA = "ingested_at timestamp_ntz, origin_country string, total_flights bigint, avg_velocity double, on_ground bigint"


def start_latest_country_state(
    spark: SparkSession, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Keep, per country, the KPI row of its most recent window, from what ``start_country_kpis`` writes."""
    return _start_latest(spark, snapshot_kpis_path(layout), SNAPSHOT_KPIS_SCHEMA, "origin_country", ["ingested_at"], checkpoint, available_now, interval)


def read_latest_country_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each country's latest KPI row; ``checkpoint`` is that of the stream which keeps it."""
    latest = _read_latest(spark, checkpoint)
    return latest.select(
        "origin_country", stamps.window_start("ingested_at").alias("window_start"), "ingested_at", "total_flights", "avg_velocity", "on_ground"
    )


_POSITION_FIELDS = [
    "callsign", "origin_country", "longitude", "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
]
POSITIONS_SCHEMA = (
    "icao24 string, ingested_at timestamp_ntz, position int, callsign string, origin_country string, longitude double, "
    "latitude double, baro_altitude double, on_ground boolean, velocity double, true_track double"
)


def last_positions(rows: DataFrame) -> DataFrame:
    """Per aircraft id: the located vector of its newest snapshot, the last one within it."""
    located = rows.where((F.col("icao24") != "") & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    values = F.struct("ingested_at", "position", *_POSITION_FIELDS)
    best = located.groupBy("icao24").agg(F.max_by(values, F.struct("ingested_at", "position")).alias("b"))
    return best.select("icao24", "b.*")


def _sightings(layout: batch.Layout) -> str:
    return f"{layout.root.rstrip('/')}/sightings"


def start_sightings(
    landed_stream: DataFrame, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Append where each micro-batch saw every aircraft last.

    The archive decides which landing of a stamp counts, so one that lands again changes nothing.
    """

    def body(spark: SparkSession, df: DataFrame, _: int) -> None:
        days = bronze.archive_landings(spark, df, layout.archive)
        if not days:
            return
        current = S.vectors(S.judged(batch.archived_as_landed(spark, layout, df, days)))
        fresh = current.select("ingested_at", "position", *S.decoded_fields(["icao24", *_POSITION_FIELDS]))
        last_positions(fresh).write.mode("append").parquet(_sightings(layout))

    return _start(landed_stream, body, checkpoint, available_now, interval)


def start_aircraft_positions(
    spark: SparkSession, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Keep every aircraft's last known position current, from what ``start_sightings`` writes."""
    return _start_latest(spark, _sightings(layout), POSITIONS_SCHEMA, "icao24", ["ingested_at", "position"], checkpoint, available_now, interval)


def read_aircraft_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every aircraft's last known position; ``checkpoint`` is that of the stream which keeps it."""
    return _read_latest(spark, checkpoint).drop("position")


# Per-window headline totals over the winning row of each window and country.

WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp_ntz, total_flights bigint, countries bigint, "
    "avg_global_velocity double, total_on_ground bigint, run_date date"
)


def window_totals(kpis: DataFrame) -> DataFrame:
    """Flights, countries, unweighted mean speed and grounded aircraft per window."""
    return kpis.groupBy("window_start").agg(
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.count_distinct("origin_country").alias("countries"),
        F.avg(F.when(~F.isnan("avg_velocity"), F.col("avg_velocity"))).alias("avg_global_velocity"),
        F.sum("on_ground").cast("bigint").alias("total_on_ground"),
    )


def _totals_paths(layout: batch.Layout) -> tuple[str, str]:
    base = layout.root.rstrip("/")
    return f"{base}/window_kpis", f"{base}/window_totals"


def read_window_totals(spark: SparkSession, layout: batch.Layout) -> DataFrame:
    _, path = _totals_paths(layout)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], WINDOW_TOTALS_SCHEMA).drop("run_date")
    return spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(path).drop("run_date")


def start_window_totals(
    landed_stream: DataFrame, layout: batch.Layout, checkpoint: str,
    available_now: bool = False, interval: str = FETCH_INTERVAL,
) -> StreamingQuery:
    """Keep per-window totals current as snapshots and reruns land.

    The winning row per window and country is kept in a KPI table (a late
    landing never replaces a newer snapshot); the totals of the run days a
    micro-batch touched are then recomputed and their partitions replaced.
    """
    kpis_path, totals_path = _totals_paths(layout)

    def body(spark: SparkSession, df: DataFrame, _: int) -> None:
        fresh = K.latest_per_window(_snapshot_kpis_of_batch(spark, df, layout), keep_overlong=True).checkpoint()
        days = kpi_table.upsert_kpis(spark, fresh, kpis_path)
        if not days:
            return
        touched = kpi_table.read_stored(spark, kpis_path).where(F.col("run_date").isin(days))
        totals = window_totals(touched).withColumn("run_date", stamps.run_date("window_start"))
        (
            totals.repartition("run_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(totals_path)
        )

    return _start(landed_stream, body, checkpoint, available_now, interval)

