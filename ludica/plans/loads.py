"""End-to-end load jobs: land zones, stage days and keep the versioned history.

Each job takes the folder of input tables and a work folder that holds its
own tables (zones, staging, history versions). Runs are repeatable: a day's
zone folders and staging partition are replaced, and history is published only
after the merge has been written, as the apps that it changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import history as hops
from ludica.functions import payload_fields as pf
from ludica.operators import payloads as pops
from ludica.operators import worklist as wops
from ludica.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from ludica.session import new_work_dir, written_once
from ludica.sources import tables_store as store
from ludica.sources import zones
from ludica.sources.tables import read_table


@dataclass(frozen=True)
class Workspace:
    """Locations of one deployment's tables under a root folder."""

    root: str

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean_zone(self) -> str:
        return f"{self.root}/clean"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def history(self) -> str:
        return f"{self.root}/history"


@dataclass(frozen=True)
class Run:
    run_id: int
    run_date: dt.date
    is_initial_load: bool
    max_apps: int | None


def run_info(spark: SparkSession, tables: str, run_id: int) -> Run:
    """The load_runs row of one run (a single-row lookup)."""
    row = read_table(spark, tables, "load_runs").filter(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"unknown run {run_id}")
    return Run(row["run_id"], row["run_date"], bool(row["is_initial_load"]), row["max_apps"])


def _workspace(spark: SparkSession, label: str, work_dir: str | None) -> Workspace:
    return Workspace(work_dir or new_work_dir(spark, label))


def seed_history(spark: SparkSession, ws: Workspace, history: DataFrame) -> None:
    """Publish ``history`` as the first version when the workspace has none."""
    if store.published_version(spark, ws.history) is None:
        store.publish_history(spark, ws.history, history)


def land_and_stage(spark: SparkSession, ws: Workspace, payloads: DataFrame, day: dt.date) -> DataFrame:
    """Land raw and cleaned records of ``day``, replace the day's staging partition, return the staged rows.

    Staging is loaded from the clean zone, typed and checked, as the source job
    loads its files.
    """
    valid = pops.valid_payloads(payloads.filter(F.col("load_date") == F.lit(day)), keep_columns=("payload",))
    raw = valid.select("appid", pf.inline_field(pf.field(F.col("v"), "name")).text.alias("name"),
                       F.col("payload").alias("data"), "load_date")
    zones.write_zone_day(raw, ws.raw_zone, day, keep_nulls=False)
    cleaned = pops.project_clean(valid.drop("payload"), leading=())
    zones.write_zone_day(cleaned.select(*STAGING_COLUMNS), ws.clean_zone, day, keep_nulls=True)
    staged = zones.read_clean_zone(spark, ws.clean_zone, day)
    store.replace_staging_day(spark, ws.staging, day, staged)
    return store.read_staging(spark, ws.staging).filter(F.col("load_date") == F.lit(day))


def day_payloads(spark: SparkSession, tables: str, day: dt.date, appids: DataFrame) -> DataFrame:
    """The day's landed responses for the planned ids (each response once, whatever its run)."""
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(day))
    return payloads.join(appids.select("appid").distinct(), "appid", "left_semi")


def plan_run(spark: SparkSession, tables: str, run: Run, history: DataFrame) -> DataFrame:
    """The work list of one run, planned against ``history``."""
    lists = read_table(spark, tables, "app_lists").filter(F.col("run_id") == run.run_id)
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(run.run_date))
    valid = pops.valid_payloads(payloads)
    runs = read_table(spark, tables, "load_runs").filter(F.col("run_id") == run.run_id)
    return wops.plan_work_list(lists, valid, history, runs)


def daily_catalog_load(spark: SparkSession, tables: str, run_id: int = 3, work_dir: str | None = None) -> DataFrame:
    """One day's incremental load: plan, clean, land, stage and merge; returns the published history.

    The tables are created when absent (history is seeded from the input
    ``catalog_history``). Known ids come from versions that start before the
    run's date, so a rerun of the day plans the same work.
    """
    ws = _workspace(spark, "daily-load", work_dir)
    run = run_info(spark, tables, run_id)
    store.create_staging_table(spark, ws.staging)
    seed_history(spark, ws, hops.history_rows(read_table(spark, tables, "catalog_history")))
    history = store.read_history(spark, ws.history)

    plan = plan_run(spark, tables, run, history.filter(F.col("valid_from") < F.lit(run.run_date)))
    plan = plan.select("appid").distinct().checkpoint(eager=True)
    staged = land_and_stage(spark, ws, day_payloads(spark, tables, run.run_date, plan), run.run_date)
    store.publish_changes(spark, ws.history, hops.merge_changes(history, staged))
    return store.read_history(spark, ws.history)


def initial_catalog_load(spark: SparkSession, tables: str, run_id: int = 2, work_dir: str | None = None) -> DataFrame:
    """First load into an empty history: truncated list as it is, one open version per fetched app."""
    ws = _workspace(spark, "initial-load", work_dir)
    run = run_info(spark, tables, run_id)
    store.create_staging_table(spark, ws.staging)
    store.create_history_table(spark, ws.history)

    lists = read_table(spark, tables, "app_lists").filter(F.col("run_id") == run.run_id)
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(run.run_date))
    entries = wops.truncate_by_rate(lists, pops.valid_payloads(payloads))
    if run.max_apps is not None and run.max_apps > 0:
        entries = entries.filter(F.col("pos") < F.lit(run.max_apps))
    staged = land_and_stage(spark, ws, day_payloads(spark, tables, run.run_date, entries), run.run_date)
    merged = hops.merge_history(store.read_history(spark, ws.history), staged)
    store.publish_history(spark, ws.history, merged)
    return store.read_history(spark, ws.history)


def catalog_backfill(spark: SparkSession, tables: str, work_dir: str | None = None) -> DataFrame:
    """Merge every staged day at once and publish the result as a new history version."""
    ws = _workspace(spark, "backfill", work_dir)
    merged = hops.merge_history(read_table(spark, tables, "catalog_history"), read_table(spark, tables, "catalog_staging"))
    store.publish_history(spark, ws.history, merged)
    return store.read_history(spark, ws.history)


def daily_history_replay(spark: SparkSession, tables: str, work_dir: str | None = None) -> DataFrame:
    """Merge the staged days one at a time in date order, publishing what each changes before the next."""
    ws = _workspace(spark, "replay", work_dir)
    # Each day then reads its own rows only.
    staging = written_once(read_table(spark, tables, "catalog_staging"), "staged-days", "load_date")
    seed_history(spark, ws, hops.history_rows(read_table(spark, tables, "catalog_history")))
    days = [r[0] for r in staging.select("load_date").distinct().orderBy("load_date").collect()]
    for day in days:
        current = store.read_history(spark, ws.history)
        store.publish_changes(spark, ws.history, hops.merge_changes(current, hops.staged_day(staging, day)))
    return store.read_history(spark, ws.history)


def write_raw_zone(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 7, 20),
                   work_dir: str | None = None) -> DataFrame:
    """Land one day's raw records; returns the day's folder read back."""
    ws = _workspace(spark, "raw-zone", work_dir)
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(day))
    zones.write_zone_day(pops.raw_envelope(payloads).drop("fetch_id"), ws.raw_zone, day, keep_nulls=False)
    return zones.read_raw_zone(spark, ws.raw_zone, day)


def write_clean_zone(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 7, 20),
                     work_dir: str | None = None) -> DataFrame:
    """Land one day's cleaned records with nulls written out; returns the day's folder read back."""
    ws = _workspace(spark, "clean-zone", work_dir)
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(day))
    cleaned = pops.clean_catalog(payloads).select(*STAGING_COLUMNS)
    zones.write_zone_day(cleaned, ws.clean_zone, day, keep_nulls=True)
    return zones.read_clean_zone(spark, ws.clean_zone, day)


def load_staging_day(spark: SparkSession, tables: str, day: dt.date = dt.date(2025, 7, 20),
                     work_dir: str | None = None) -> DataFrame:
    """Stage one day's cleaned records, replacing what an earlier load staged for that day."""
    ws = _workspace(spark, "staging", work_dir)
    if not store.fs.exists(spark, ws.staging):
        store.replace_staging_days(spark, ws.staging, read_table(spark, tables, "catalog_staging"))
    payloads = read_table(spark, tables, "app_payloads").filter(F.col("load_date") == F.lit(day))
    cleaned = pops.clean_catalog(payloads).select(*STAGING_COLUMNS)
    store.replace_staging_day(spark, ws.staging, day, cleaned)
    return store.read_staging(spark, ws.staging)


def stage_landed_days(spark: SparkSession, clean_zone: str, staging: str, days: list[dt.date]) -> DataFrame:
    """Load the clean zone's files of the given days into the staging table, with whatever new fields they bring.

    The files alone say which fields are new and of what type; those are added
    to the table, whose other columns keep their types. All days are read and
    written together. A day then holds exactly its files' records, or none, so
    loading it again changes nothing; other days stay as they are. A value that
    a column's type can't hold fails the load before anything is replaced.
    """
    landed = zones.days_with_records(spark, clean_zone, days)
    schema = store.add_staging_columns(
        spark, staging, zones.new_fields(spark, clean_zone, landed, store.staging_schema(spark, staging)))
    if landed:
        rows = zones.read_zone(spark, clean_zone, schema, landed[0], landed[-1])
        store.replace_staging_days(spark, staging, rows.where(F.col("load_date").isin(landed)))
    nothing = spark.createDataFrame([], STAGING_SCHEMA)
    for day in zones.stored_days(spark, staging, min(days, default=dt.date.max), max(days, default=dt.date.min)):
        if day in days and day not in landed:
            store.replace_staging_day(spark, staging, day, nothing)
    return store.read_staging(spark, staging)


def write_history_layout(spark: SparkSession, tables: str, work_dir: str | None = None) -> DataFrame:
    """Store the history by valid_from day, clustered by appid; returns the published table."""
    ws = _workspace(spark, "history-layout", work_dir)
    store.publish_history(spark, ws.history, read_table(spark, tables, "catalog_history"))
    return store.read_history(spark, ws.history)


def reclean_raw_zone(spark: SparkSession, raw_zone: str, clean_zone: str, day_from: dt.date,
                     day_to: dt.date) -> DataFrame:
    """Rebuild cleaned records from the raw zone for [day_from, day_to] and replace those clean-zone days.

    Nothing is fetched again: each raw record's ``data`` is cleaned as the
    response it was, under the record's requested appid and load date. Days of
    the range without a usable record are emptied.
    """
    raw = zones.read_raw_zone(spark, raw_zone, day_from, day_to)
    as_payloads = raw.select(F.lit(None).cast("bigint").alias("fetch_id"), "appid", "load_date",
                             F.lit(None).cast("bigint").alias("run_id"),
                             F.lit(200).alias("http_status"), F.col("data").alias("payload"))
    cleaned = pops.project_clean(pops.valid_payloads(as_payloads), leading=())
    zones.write_clean_zone(cleaned, clean_zone)
    written = {row[0] for row in cleaned.select("load_date").distinct().collect()}
    for day in zones.stored_days(spark, clean_zone, day_from, day_to):
        if day not in written:
            zones.write_zone_day(spark.createDataFrame([], STAGING_SCHEMA), clean_zone, day, keep_nulls=True)
    return zones.read_clean_zone(spark, clean_zone, day_from, day_to)
