"""The KPI load: landed snapshots to archive, quarantine, daily files and KPI history.

One body serves the batch job and every micro-batch of the stream:

1. archive the first landing of every new stamp (bronze);
2. keep unusable landings aside with their reason;
3. from the archived payloads of this input's stamps, sum each valid snapshot
   per country, keep the latest snapshot per window and country, keep
   over-long country names aside, and upsert the rest into the KPI history;
4. rewrite the daily silver and gold files of the run days touched, from the
   archive, so a late landing never replaces a newer snapshot's file.

Every step is idempotent: rerunning over the same input changes only the
load time of the rows it writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators import kpis as K
from skytally.operators import snapshots as S
from skytally.plans import bronze, exports, kpi_table, quarantine
from skytally.plans.workspace import checkpoint_root
from skytally.sources import landing


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its tables and files."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def archive(self) -> str:
        return self._at("bronze")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")

    @property
    def silver(self) -> str:
        return self._at("silver")

    @property
    def gold(self) -> str:
        return self._at("gold")

    @property
    def kpis(self) -> str:
        return self._at("kpis")


def as_landed(archived: DataFrame) -> DataFrame:
    """Archive rows shaped like landings; each name is archived once, so it also serves as the id."""
    return archived.select(
        "source_file", "payload", F.col("ingested_at").alias("landed_at"), F.col("source_file").alias("landing_id")
    )


def archived_as_landed(spark: SparkSession, layout: Layout, landed: DataFrame, days: list, strict: bool = False) -> DataFrame:
    """Archived payloads of the stamps present in ``landed``, shaped like landings: the valid ones, or all if ``strict``."""
    mine = S.stamped(landed.select("source_file")).select("ingested_at")
    archived = bronze.read_archive(spark, layout.archive, days, mine)
    return as_landed(archived if strict else archived.where(F.col("verdict") == "ok"))


def kpi_rows(country_kpis: DataFrame, window_start: dt.datetime | None = None) -> DataFrame:
    """Latest KPI row per window and country, over-long names included, with ``ingested_at``."""
    return K.latest_per_window(country_kpis, keep_overlong=True, window_start=window_start)


def _export(spark: SparkSession, layout: Layout, archived: DataFrame, chosen: DataFrame) -> None:
    """Write the silver and gold files of the run days in ``chosen`` from its archived snapshots."""
    # One stamp per run day; named in the filter, they let the scan skip other payloads.
    chosen_stamps = [r.ingested_at for r in chosen.select("ingested_at").collect()]
    silver = exports.daily_silver(as_landed(archived.where(F.col("ingested_at").isin(chosen_stamps))), chosen).checkpoint()
    exports.export_silver(spark, silver, layout.silver)
    exports.export_gold(spark, exports.daily_gold(silver), layout.gold)


def export_days(spark: SparkSession, layout: Layout, run_days: list) -> None:
    """Rewrite the silver and gold files of ``run_days`` from the archive."""
    if run_days:
        archived = bronze.read_archive(spark, layout.archive, sorted(set(run_days) | {d + dt.timedelta(days=1) for d in run_days}))
        _export(spark, layout, archived, exports.latest_valid_archived(archived).where(F.col("run_date").isin(run_days)))


def export_named(spark: SparkSession, layout: Layout, landed: DataFrame, window_start: dt.datetime) -> None:
    """Write the latest valid snapshot of ``landed`` as the silver and gold files of the named window's day."""
    mine = S.stamped(landed.select("source_file")).select("ingested_at")
    archived = bronze.read_archive(spark, layout.archive, bronze.touched_dates(landed), mine)
    _export(spark, layout, archived, exports.latest_valid_archived(archived, window_start))


def _touched(landed: DataFrame) -> tuple[list, list]:
    """The fetch days and the run days of ``landed``, read from file names only."""
    at = S.stamped(landed.select("source_file")).select(
        F.col("ingested_at").cast("date").alias("fetched"), stamps.run_date(stamps.window_start("ingested_at")).alias("run")
    )
    days = at.distinct().collect()
    return sorted({d.fetched for d in days}), sorted({d.run for d in days})


def load_kpis(
    spark: SparkSession, landed: DataFrame, layout: Layout, load_time: Column | None = None,
    window_start: dt.datetime | None = None, strict: bool = False,
) -> list:
    """Keep unusable landings aside, archive the others and upsert their KPI rows.

    Returns the run days whose files may change.
    """
    checkpoint_root(spark)
    landed = S.identified(landed)
    kpi_table.create_kpi_table(spark, layout.kpis)
    days, run_days = _touched(landed)
    quarantine.quarantine_landings(spark, landed, layout.quarantine, days)
    if not days:
        return []
    bronze.archive_landings(spark, landed, layout.archive, days)
    # The archive is already written, so only the much smaller KPI rows are checkpointed.
    current = archived_as_landed(spark, layout, landed, days, strict)
    rows = kpi_rows(K.snapshot_country_kpis(current, strict=strict, once=True), window_start).checkpoint()
    fits, rejected = quarantine.split_overlong(rows)
    quarantine.quarantine_rows(spark, rejected, layout.quarantine)
    kpi_table.upsert_kpis(spark, fits, layout.kpis, load_time)
    return run_days


def load(
    spark: SparkSession, landed: DataFrame, layout: Layout, load_time: Column | None = None,
    window_start: dt.datetime | None = None, strict: bool = False,
) -> None:
    """Run the whole load over ``landed`` (rows of ``source_file, payload, landed_at``).

    A late or manual run can name the window that it belongs to: all its KPI
    rows are then filed under ``window_start`` (UTC), and its latest valid snapshot makes
    that day's files.  If ``strict``, a document that isn't valid stops the load
    before the KPI history changes; it is archived and kept aside all the same.
    """
    landed = S.identified(landed)
    run_days = load_kpis(spark, landed, layout, load_time, window_start, strict)
    if window_start is None:
        export_days(spark, layout, run_days)
    elif run_days:
        export_named(spark, layout, landed, window_start)


def load_files(spark: SparkSession, folder: str, layout: Layout, namespace: str) -> DataFrame:
    """Run the whole load over the JSON files landed in ``folder``; return the catalog's KPI table."""
    load(spark, landing.read_landing(spark, folder), layout)
    return kpi_table.register_kpi_table(spark, layout.kpis, namespace)
