"""Periods of days put together from single days and from versions: time on the store's list, and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Day number of an interval without an end.
_NEVER = 2 ** 31 - 1


def listing_periods(app_lists: DataFrame) -> DataFrame:
    """Each unbroken series of list days an app was on, and the day it was first missing.

    Dates without any usable entry are failed fetches and break no series.
    ``delisted_on`` is NULL while the app is still listed. Repeated entries are
    reduced before they are moved, so an app's window holds one row a day.
    """
    listed = F.filter("applist.apps.appid", lambda a: a.isNotNull() & (a != 0))
    days = app_lists.where(F.size(listed) > 0).select(F.col("list_date").alias("day")).distinct()
    # One row a day: the calendar bounds this window.
    calendar = Window.orderBy("day")
    days = days.select("day", F.row_number().over(calendar).alias("number"), F.lead("day").over(calendar).alias("next_day"))
    apps = app_lists.select(F.col("list_date").alias("day"), F.explode(listed).alias("appid")).distinct()
    # Within a series the day's number and the app's own count of days grow together.
    count = F.row_number().over(Window.partitionBy("appid").orderBy("number"))
    series = apps.join(days, "day").withColumn("series", F.col("number") - count)
    return series.groupBy("appid", "series").agg(
        F.min("day").alias("listed_from"), F.max("day").alias("last_listed"),
        F.max_by("next_day", "day").alias("delisted_on")).drop("series")


def sale_periods(history: DataFrame) -> DataFrame:
    """Each unbroken run of days on which an app had a discount, with its lowest price and highest discount.

    Discounted versions that overlap or follow one another without a gap form
    one run. ``sale_end`` is the first day after it, NULL while the sale lasts.
    Versions of one app and start are combined first, so an app's window grows
    with the calendar only.
    """
    start = F.unix_date("valid_from")
    end = F.coalesce(F.unix_date("valid_to"), F.lit(_NEVER))
    sales = (history.where(F.col("discount") > 0).select("appid", "price", "discount", start.alias("start"), end.alias("end"))
             .where("start < end").groupBy("appid", "start")
             .agg(F.max("end").alias("end"), F.min("price").alias("price"), F.max("discount").alias("discount")))
    in_order = Window.partitionBy("appid").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    runs = sales.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    return (runs.groupBy("appid", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("price").alias("lowest_price"), F.max("discount").alias("highest_discount"))
            .select("appid", F.date_from_unix_date("start").alias("sale_start"),
                    F.when(F.col("end") < _NEVER, F.date_from_unix_date("end")).alias("sale_end"),
                    "lowest_price", "highest_discount"))
