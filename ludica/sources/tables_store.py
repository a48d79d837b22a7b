"""The staging table and the versioned history table, stored as Parquet folders.

Staging is partitioned by ``load_date``; loading a day replaces only that
day's partition (dynamic partition overwrite), so a rerun never doubles rows.
Its columns are stored beside it. They only ever grow, so rows written before a
column was added read it as NULL, and no reader has to look into every file.

History is kept as immutable versions: ``<root>/v=<id>/`` folders, each the
whole table partitioned by ``valid_from`` and sorted by ``appid`` within each
file. Between versions, a merge writes only the apps that it changes: the whole
new history of each, under ``<root>/changes/change=<id>/``. Readers take an
app's rows from the last change that holds it, or else from the version. When
the changes have grown to a share of the version, they are folded into a new one.

Versions and changes are published by a ``_PUBLISHED`` marker written only after
their files are committed, so a failed or stopped writer leaves readers where
they were. Ids are time-ordered, so no folder is ever rewritten while it is
read. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from ludica.sources import fs

PUBLISHED = "_PUBLISHED"
COLUMNS_FILE = "_columns-"
# Changes are folded into a new version once they hold this share of its bytes, or are this many.
FOLD_SHARE, FOLD_CHANGES = 0.5, 30


def create_staging_table(spark: SparkSession, root: str) -> None:
    """Create an empty, typed staging table when ``root`` holds none."""
    if not fs.exists(spark, root):
        spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").partitionBy("load_date").parquet(root)


def staging_schema(spark: SparkSession, root: str) -> T.StructType:
    """The staging table's columns: the typed catalog record and whatever was added since, in that order."""
    stored = [f for f in fs.list_files(spark, root) if f.startswith(COLUMNS_FILE) and f.endswith(".json")]
    return T.StructType.fromJson(json.loads(fs.read_text(spark, f"{root}/{stored[-1]}"))) if stored else STAGING_SCHEMA


def add_staging_columns(spark: SparkSession, root: str, fields: list[T.StructField]) -> T.StructType:
    """Add the columns that the staging table lacks; those it has keep their names and types."""
    create_staging_table(spark, root)
    schema = staging_schema(spark, root)
    new = [T.StructField(f.name, f.dataType, True) for f in fields if f.name not in schema.names]
    if not new:
        return schema
    wider = T.StructType([*schema.fields, *new])
    # Newer column lists sort after older ones and never replace them.
    fs.write_text(spark, f"{root}/{COLUMNS_FILE}{len(wider.fields):06d}.json", wider.json())
    return wider


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    schema = staging_schema(spark, root)
    return spark.read.schema(schema).parquet(root).select(*schema.names)


def replace_staging_days(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Write ``rows`` as the staging partitions of their load dates, replacing what those days held.

    Further columns of ``rows`` are added to the table.
    """
    schema = add_staging_columns(spark, root, rows.schema.fields)
    (rows.select(*[c for c in schema.names if c in rows.columns])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(root))


def append_staging_evolving(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append rows that may carry new columns; older rows read them as NULL."""
    add_staging_columns(spark, root, rows.schema.fields)
    rows.write.mode("append").partitionBy("load_date").parquet(root)


def published_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published history version, or None."""
    for name in reversed(fs.list_dirs(spark, root)):
        if name.startswith("v=") and fs.exists(spark, f"{root}/{name}/{PUBLISHED}"):
            return f"{root}/{name}"
    return None


def published_changes(spark: SparkSession, root: str) -> list[str]:
    """Folders of the changes published since the newest version, oldest first."""
    version = published_version(spark, root)
    since = version.rsplit("=", 1)[1] if version else ""
    return [f"{root}/changes/{name}" for name in fs.list_dirs(spark, f"{root}/changes")
            if name.partition("=")[2] > since and fs.exists(spark, f"{root}/changes/{name}/{PUBLISHED}")]


def _new_id(spark: SparkSession, root: str) -> str:
    """An id that sorts after those of everything published, whatever the clock says."""
    published = [path.rsplit("=", 1)[1] for path in (published_version(spark, root), *published_changes(spark, root)) if path]
    latest = max((int(name.split("-")[0]) for name in published), default=0)
    return f"{max(int(time.time() * 1000), latest + 1):015d}-{uuid.uuid4().hex[:8]}"


def read_history(spark: SparkSession, root: str, active_only: bool = False) -> DataFrame:
    """The published history, closed versions included unless ``active_only``.

    An empty typed table when nothing is published yet.
    """
    path = published_version(spark, root)
    if path is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)
    changes = published_changes(spark, root)
    if changes:
        changed = (spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField("change", T.StringType())]))
                   .option("basePath", f"{root}/changes").parquet(*changes))
        last = changed.groupBy(F.col("appid").alias("changed_app")).agg(F.max("change").alias("last_change"))
        own = F.col("appid").eqNullSafe(F.col("changed_app"))
        history = history.join(last, own, "left_anti").unionByName(
            changed.join(last, own & (F.col("change") == F.col("last_change")), "left_semi").select(*HISTORY_COLUMNS))
    return history.filter(F.col("is_active")) if active_only else history


def create_history_table(spark: SparkSession, root: str) -> None:
    """Publish an empty first version when the table has none."""
    if published_version(spark, root) is None:
        publish_history(spark, root, spark.createDataFrame([], HISTORY_SCHEMA))


def publish_history(spark: SparkSession, root: str, history: DataFrame, partitions: int | None = None) -> str:
    """Write ``history`` as a new version laid out by valid_from and appid, then publish it.

    Rows are range-partitioned and sorted by both, so each task writes few date
    folders, and the files of a day that holds many rows cover separate appid
    ranges, which lookups by date and id skip by. The marker is written after
    the job commits.
    """
    path = f"{root}/v={_new_id(spark, root)}"
    ranges = (partitions, "valid_from", "appid") if partitions else ("valid_from", "appid")
    laid_out = (history.select(*HISTORY_COLUMNS).repartitionByRange(*ranges)
                .sortWithinPartitions("valid_from", "appid"))
    laid_out.write.mode("errorifexists").partitionBy("valid_from").parquet(path)
    fs.touch(spark, f"{path}/{PUBLISHED}")
    return path


def publish_changes(spark: SparkSession, root: str, changes: DataFrame) -> None:
    """Publish the whole new history of some apps; all others stay as they are.

    What is written grows with the changed apps. From time to time the changes
    are folded into a new version, which costs no more than a fixed multiple of
    writing them.
    """
    create_history_table(spark, root)
    path = f"{root}/changes/change={_new_id(spark, root)}"
    (changes.select(*HISTORY_COLUMNS).hint("rebalance", "appid").sortWithinPartitions("appid", "valid_from")
     .write.mode("errorifexists").parquet(path))
    if spark.read.schema(HISTORY_SCHEMA).parquet(path).isEmpty():
        return
    fs.touch(spark, f"{path}/{PUBLISHED}")
    pending = published_changes(spark, root)
    held = sum(fs.total_bytes(spark, change) for change in pending)
    if len(pending) >= FOLD_CHANGES or held >= FOLD_SHARE * fs.total_bytes(spark, published_version(spark, root)):
        publish_history(spark, root, read_history(spark, root))


def replace_staging_day(spark: SparkSession, root: str, day, rows: DataFrame) -> None:
    """Replace the staging partition of ``day`` with ``rows``, even when there are none."""
    create_staging_table(spark, root)
    rows.select(*STAGING_COLUMNS).drop("load_date").write.mode("overwrite").parquet(
        f"{root}/load_date={day.isoformat()}")
