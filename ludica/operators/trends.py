"""Time series of the catalog, and what its loads lost, missed or left blank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.operators.payloads import usable, with_parsed
from ludica.schemas import ATTRIBUTE_COLUMNS

# Prices as exact numbers, so that a running sum returns to what it was.
EXACT = "decimal(38,10)"
# Statuses of requests that may succeed when they are repeated; a time-out has none.
PASSING_FAILURES = (429, 500, 502, 503, 504)
# Text that stands for a missing label.
DEFAULT_LABELS = {"developer": "Unknown", "publisher": "Unknown", "score_rank": "N/A"}


def catalog_trends(history: DataFrame) -> DataFrame:
    """Apps, free and discounted apps, average price and review counts of every day since the first version.

    The versions are swept once: each adds its figures on the day it starts and
    takes them away on the day it ends, and running sums over the days give the
    series. Neither the versions nor the apps are ever repeated for the days
    they last. An app whose versions overlap counts once a day, so each of its
    starting days adds it only for the time that earlier ones leave open.
    """
    versions = (history.where("valid_from IS NOT NULL").select(*ATTRIBUTE_COLUMNS, "valid_from", "valid_to").distinct()
                .where("valid_to IS NULL OR valid_from < valid_to"))
    price = F.col("price").try_cast(EXACT)
    figures = {"price_sum": price, "prices": price.isNotNull().cast("long"),
               "positive_sum": F.col("positive"), "positives": F.col("positive").isNotNull().cast("long"),
               "negative_sum": F.col("negative"), "negatives": F.col("negative").isNotNull().cast("long")}
    sums = _changes(versions, F.col("valid_from"), F.col("valid_to"), figures)

    # At most one row for an app and starting day, so an app's window grows with the calendar only.
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce("valid_to", far)
    groups = {"apps": F.lit(True), "free_apps": F.col("price") == 0, "discounted_apps": F.col("discount") > 0}
    starts = versions.where("appid IS NOT NULL").groupBy("appid", "valid_from").agg(
        *[F.max(F.when(member, end)).alias(name) for name, member in groups.items()])
    earlier = Window.partitionBy("appid").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    opened = starts.select("valid_from", *[F.struct(
        F.greatest("valid_from", F.max(name).over(earlier)).alias("start"), F.col(name).alias("end")).alias(name)
        for name in groups])
    spells = opened.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("group"), F.col(f"{name}.start").alias("start"), F.col(f"{name}.end").alias("end"))
        for name in groups])).alias("s")).select("s.*").where("start < end")
    apps = _changes(spells, F.col("start"), F.nullif("end", far),
                    {name: (F.col("group") == name).cast("long") for name in groups})

    totals = [*groups, *figures]
    changes = (sums.unionByName(apps, allowMissingColumns=True).groupBy("day")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals]))
    span = history.agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row a day on both sides: the calendar bounds this window.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals])
    return series.select(
        "day", *groups, F.try_divide(F.col("price_sum").cast("double"), "prices").alias("average_price"),
        *[F.when(F.col(f"{c}s") > 0, F.col(f"{c}_sum")).cast("long").alias(c) for c in ("positive", "negative")])


def _changes(rows: DataFrame, start: Column, end: Column, figures: dict[str, Column]) -> DataFrame:
    """What each day adds to the figures: those of rows that start on it less those of rows that end on it."""
    return (rows.select(F.explode(F.array(
        F.struct(start.alias("day"), *[v.alias(c) for c, v in figures.items()]),
        F.struct(end.alias("day"), *[(-v).alias(c) for c, v in figures.items()]))).alias("c"))
        .select("c.*").where("day IS NOT NULL").groupBy("day").agg(*[F.sum(c).alias(c) for c in figures]))


def requests_to_retry(payloads: DataFrame) -> DataFrame:
    """Apps whose latest requests all failed for a passing reason: how many since the last answer, and since when.

    Only ``fetched_at`` orders the requests. Each app has one latest answer, so
    the failures of an app with very many can be split among tasks that match
    them with it.
    """
    passing = F.col("http_status").isNull() | F.col("http_status").isin(*PASSING_FAILURES)
    answered = payloads.where(~passing).groupBy("appid").agg(F.max("fetched_at").alias("answered_at"))
    failures = payloads.where(passing & F.col("appid").isNotNull()).select("appid", "fetched_at")
    since = F.col("answered_at").isNull() | (F.col("fetched_at") > F.col("answered_at"))
    return (failures.join(answered, "appid", "left").where(since).groupBy("appid")
            .agg(F.count("*").alias("failures"), F.min("fetched_at").alias("failing_since")))


def reconcile_loads(app_lists: DataFrame, payloads: DataFrame, staging: DataFrame) -> DataFrame:
    """Per date, the distinct apps listed, requested, usable and staged, and those that a step lost or can't explain.

    Each table is read once, and hands in which steps it saw an app in. Marks of
    the same date and app are combined before they are moved and once after.
    """
    steps = ("listed", "requested", "usable", "staged")

    def seen(rows: DataFrame, day: str, **marks: Column) -> DataFrame:
        return rows.select(F.col(day).alias("load_date"), "appid",
                           *[marks.get(step, F.lit(False)).alias(step) for step in steps])
    yes = F.lit(True)
    # A date whose list is empty still has a row, without an app.
    listed = app_lists.select("list_date", F.explode_outer("applist.apps.appid").alias("appid"))
    listed = listed.withColumn("appid", F.nullif("appid", F.lit(0)))
    requested = with_parsed(payloads.select("appid", "load_date", "http_status", "payload"))
    marks = (seen(listed, "list_date", listed=yes)
             .unionByName(seen(requested, "load_date", requested=yes,
                               usable=F.coalesce(usable(F.col("v"), F.col("kind")), F.lit(False))))
             .unionByName(seen(staging, "load_date", staged=yes)))
    apps = marks.groupBy("load_date", "appid").agg(*[F.bool_or(step).alias(step) for step in steps])

    def count(condition: str) -> Column:
        return F.count_if(F.col("appid").isNotNull() & F.expr(condition))
    return apps.where("load_date IS NOT NULL").groupBy("load_date").agg(
        *[count(step).alias(step) for step in steps], count("requested AND NOT listed").alias("unlisted"),
        count("usable AND NOT staged").alias("lost"), count("staged AND NOT usable").alias("unsourced"))


def blank_fields(cleaned: DataFrame) -> DataFrame:
    """Per date and field of cleaned records: the records, and how many hold NULL or a blank there.

    One pass counts all fields of a date side by side; the few rows that result
    are then turned into one a field.
    """
    types = dict(cleaned.dtypes)

    def blank(name: str) -> Column:
        if types[name] == "string":
            return F.col(name).isin("", DEFAULT_LABELS.get(name, ""))
        return F.size(name) == 0 if types[name].startswith("array") else F.lit(False)
    counts = cleaned.groupBy("load_date").agg(F.count("*").alias("records"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(F.col(c).isNotNull() & blank(c)).alias("blanks")).alias(c)
        for c in ATTRIBUTE_COLUMNS])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"{c}.nulls").alias("nulls"), F.col(f"{c}.blanks").alias("blanks"))
                       for c in ATTRIBUTE_COLUMNS])
    return (counts.select("load_date", "records", F.explode(fields).alias("f"))
            .select("load_date", "f.field", "records", "f.nulls", "f.blanks"))
