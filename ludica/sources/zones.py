"""Raw and clean landing zones: JSON lines partitioned by load date.

A zone is a folder with one ``load_date=YYYY-MM-DD`` sub-folder per day.
Writes use dynamic partition overwrite, so a rerun of a day replaces that
day's folder and leaves every other day as it was; files hold at most 200
records, the source job's batch size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.schemas import RAW_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from ludica.sources import fs

RECORDS_PER_FILE = 200


def _write_days(df: DataFrame, root: str, keep_nulls: bool) -> None:
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", RECORDS_PER_FILE)
       .option("ignoreNullFields", "false" if keep_nulls else "true")
       .partitionBy("load_date")
       .json(root))


def write_raw_zone(raw: DataFrame, root: str) -> None:
    """Land raw records (appid, name, data, load_date), replacing only the days present in ``raw``."""
    _write_days(raw.select("appid", "name", "data", "load_date"), root, keep_nulls=False)


def write_clean_zone(cleaned: DataFrame, root: str) -> None:
    """Land cleaned records in the 22 staging columns, every field written, NULL as null."""
    _write_days(cleaned.select(*STAGING_COLUMNS), root, keep_nulls=True)


def _day_filter(day_from: dt.date, day_to: dt.date):
    return (F.col("load_date") >= F.lit(day_from)) & (F.col("load_date") <= F.lit(day_to))


def read_zone(spark: SparkSession, root: str, schema, day_from: dt.date, day_to: dt.date | None = None,
              fail_fast: bool = True) -> DataFrame:
    """Records of the days in [day_from, day_to] from a zone; a missing zone or day gives no rows.

    The load date comes from the folder name (partition pruning keeps other
    days unread). Fields outside ``schema`` are ignored; with ``fail_fast`` a
    value of the wrong type makes the read fail instead of becoming NULL.
    """
    day_to = day_to or day_from
    if not fs.exists(spark, root) or not any(d.startswith("load_date=") for d in fs.list_dirs(spark, root)):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
    df = reader.json(root)
    return df.filter(_day_filter(day_from, day_to)).select(*[f.name for f in schema.fields])


def read_clean_zone(spark: SparkSession, root: str, day: dt.date, day_to: dt.date | None = None) -> DataFrame:
    """One day's (or a range's) cleaned records in the typed staging schema."""
    return read_zone(spark, root, STAGING_SCHEMA, day, day_to)


def read_raw_zone(spark: SparkSession, root: str, day: dt.date, day_to: dt.date | None = None) -> DataFrame:
    return read_zone(spark, root, RAW_SCHEMA, day, day_to)


def new_fields(spark: SparkSession, root: str, days: list[dt.date], known: T.StructType) -> list[T.StructField]:
    """Fields in the days' files that ``known`` lacks, with the types their values show, in order of first appearance.

    That is the first day, then the first place in a line, then the name.

    A field that is null wherever it appears is not new yet, as nothing shows
    its type. Numbers that are whole on one day and broken on another make one
    field that holds both. Names that differ from a known one by case alone
    can't be told apart in SQL, so they fail.
    """
    if not days:
        return []
    folders = [f"{root}/load_date={day.isoformat()}" for day in days]
    found = (spark.read.option("mode", "FAILFAST").option("dropFieldIfAllNull", "true").json(folders)
             .schema.fields)
    new = {f.name: f for f in found if f.name not in known.names}
    clashing = {n.lower() for n in known.names} & {n.lower() for n in new}
    if clashing:
        raise ValueError(f"landed fields differ from columns by case alone: {sorted(clashing)}")
    if len(new) < 2:
        return list(new.values())
    places = (spark.read.text(root).where(F.col("load_date").isin(days))
              .select("load_date", F.posexplode(F.json_object_keys("value")).alias("place", "name"))
              .where(F.col("name").isin(*new)).groupBy("name").agg(F.min(F.struct("load_date", "place")).alias("first")))
    return [new[row["name"]] for row in places.orderBy("first", "name").collect()]


def days_with_records(spark: SparkSession, root: str, days: list[dt.date]) -> list[dt.date]:
    """Those of the days for which the zone holds a line."""
    if not set(days) & set(stored_days(spark, root, min(days, default=dt.date.max), max(days, default=dt.date.min))):
        return []
    lines = spark.read.text(root).where(F.col("load_date").isin(days) & (F.trim("value") != ""))
    return sorted(row[0] for row in lines.select("load_date").distinct().collect())


def stored_days(spark: SparkSession, root: str, day_from: dt.date, day_to: dt.date) -> list[dt.date]:
    """Days in [day_from, day_to] that have a folder in a zone."""
    days = [dt.date.fromisoformat(name.removeprefix("load_date=")) for name in fs.list_dirs(spark, root)
            if name.startswith("load_date=") and not name.endswith("__")]
    return [day for day in days if day_from <= day <= day_to]


def write_zone_day(rows: DataFrame, root: str, day: dt.date, keep_nulls: bool) -> None:
    """Replace one day's folder of a zone with ``rows`` (all of that day), even when there are none.

    Writing to the day's own folder replaces its files whatever the new rows
    are, so a rerun that lands nothing leaves an empty day, not the old files.
    """
    (rows.drop("load_date").write.mode("overwrite")
         .option("maxRecordsPerFile", RECORDS_PER_FILE)
         .option("ignoreNullFields", "false" if keep_nulls else "true")
         .json(f"{root}/load_date={day.isoformat()}"))
