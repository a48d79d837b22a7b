"""App list documents: flattening pages into ordered entries.

A run's list is its pages' ``applist.apps`` arrays concatenated in page order.
Positions are built from per-page offsets: a small window over page sizes
(one row per page) gives each page its first position, so entries are numbered
where they are exploded, with no shuffle of the entries themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.session import checkpoint_root


def _valid_entry(e: Column) -> Column:
    return e.isNotNull() & e["appid"].isNotNull() & (e["appid"] != 0)


def _apps(only_valid: bool) -> Column:
    apps = F.col("applist.apps")
    return F.filter(apps, _valid_entry) if only_valid else apps


def _page_offsets(app_lists: DataFrame, only_valid: bool) -> DataFrame:
    sizes = app_lists.select("run_id", "page_id", "list_date",
                             F.coalesce(F.size(_apps(only_valid)), F.lit(0)).alias("n"))
    before = Window.partitionBy("run_id").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))


def valid_pages(app_lists: DataFrame) -> DataFrame:
    """One row per page: run, date, number of valid entries and the position of the first (``offset``).

    The table is checkpointed, so the steps that need only runs, sizes or
    positions do not read the lists again.
    """
    checkpoint_root(app_lists.sparkSession)
    return _page_offsets(app_lists, only_valid=True).checkpoint()


def _entries(app_lists: DataFrame, only_valid: bool, offsets: DataFrame) -> DataFrame:
    pages = app_lists.select("run_id", "page_id", "list_date", _apps(only_valid).alias("apps"))
    joined = pages.join(offsets.select("run_id", "page_id", "offset"), ["run_id", "page_id"], "inner")
    exploded = joined.select("run_id", "list_date", "offset", F.posexplode("apps").alias("i", "e"))
    return exploded.select(
        "run_id", (F.col("offset") + F.col("i")).cast("bigint").alias("pos"),
        F.col("e.appid").alias("appid"), "list_date",
    )


def read_app_list(app_lists: DataFrame, with_date: bool = False) -> DataFrame:
    """Every entry of every run's list in order: NULL entries, NULL and 0 ids and repeats included."""
    out = _entries(app_lists, False, _page_offsets(app_lists, only_valid=False))
    return out if with_date else out.drop("list_date")


def valid_app_list(app_lists: DataFrame, with_date: bool = False, pages: DataFrame | None = None) -> DataFrame:
    """Each run's entries without missing or zero ids, renumbered densely from 0.

    ``pages`` are rows of :func:`valid_pages`; only entries of those pages are returned.
    """
    out = _entries(app_lists, True, _page_offsets(app_lists, only_valid=True) if pages is None else pages)
    return out if with_date else out.drop("list_date")


def list_runs(pages: DataFrame) -> DataFrame:
    """Runs that landed at least one page, with their list date."""
    return pages.select("run_id", "list_date").distinct()
