"""Work lists: which ids each run fetches, in what order and in which batch.

The steps follow the source job: probe the first 100 listed ids, keep a share
of the list proportional to the probe's success rate, then (for incremental
runs) fetch ids never stored first and a 1% refresh sample of stored ids
after them, under the run's cap.

Every step is per run and keyed on ``appid``; positions come from the list
itself, and the dense numbers that need a sort use :func:`number_rows`, which
never puts a whole run into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.operators.app_list import list_runs, valid_app_list, valid_pages
from ludica.operators.numbering import number_rows
from ludica.session import written_once

PROBE_SIZE = 100
KEEP_FACTOR = 1.5
REFRESH_FRACTION = 0.01
BATCH_SIZE = 200
# Drops all but the highest 12 bits of a hash, which leaves 4,096 bars in its order.
_BAR_SHIFT = 52


def valid_payload_keys(valid: DataFrame) -> DataFrame:
    """Distinct (appid, load_date) that have at least one usable response."""
    return valid.select("appid", "load_date").distinct()


def probe_success_rate(app_lists: DataFrame, valid: DataFrame, sample_size: int = PROBE_SIZE,
                       pages: DataFrame | None = None) -> DataFrame:
    """Per run: the first ``sample_size`` valid entries, how many have a usable response that day, and the rate.

    ``pages`` is the table of :func:`valid_pages`, if the caller has it.
    """
    pages = valid_pages(app_lists) if pages is None else pages
    # The sample holds at most ``sample_size`` rows per run. It is kept, and its keys
    # are broadcast, so that the responses are filtered where they are read.
    sample = (valid_app_list(app_lists, with_date=True, pages=pages.filter(F.col("offset") < sample_size))
              .filter(F.col("pos") < sample_size).checkpoint())
    sample_keys = F.broadcast(sample.select("appid", "list_date").distinct())
    keys = valid_payload_keys(valid).withColumnRenamed("load_date", "list_date")
    keys = keys.join(sample_keys, ["appid", "list_date"], "left_semi").withColumn("hit", F.lit(True))
    counts = (sample.join(keys, ["appid", "list_date"], "left").groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("sampled"), F.count("hit").alias("valid")))
    out = list_runs(pages).select("run_id").join(counts, "run_id", "left").fillna(0, ["sampled", "valid"])
    rate = F.when(F.col("sampled") > 0, F.col("valid").cast("double") / F.col("sampled").cast("double")) \
            .otherwise(F.lit(0.0))
    return out.select("run_id", F.col("sampled").cast("bigint"), F.col("valid").cast("bigint"), rate.alias("rate"))


def truncate_by_rate(app_lists: DataFrame, valid: DataFrame, factor: float = KEEP_FACTOR,
                     with_date: bool = False, pages: DataFrame | None = None) -> DataFrame:
    """Per run: the first floor(n * rate * 1.5) valid entries, computed in doubles in that order."""
    pages = valid_pages(app_lists) if pages is None else pages
    rates = probe_success_rate(app_lists, valid, pages=pages).select("run_id", "rate")
    sizes = pages.groupBy("run_id").agg(F.sum("n").alias("n"))
    keep = sizes.join(rates, "run_id").select(
        "run_id", F.floor(F.col("n").cast("double") * F.col("rate") * F.lit(float(factor))).alias("keep"))
    entries = valid_app_list(app_lists, with_date=True, pages=pages)
    # One row per run: bounded by the number of runs, not by list sizes.
    out = entries.join(F.broadcast(keep), "run_id").filter(F.col("pos") < F.col("keep")).drop("keep")
    return out if with_date else out.drop("list_date")


def first_stored(history: DataFrame) -> DataFrame:
    """Each stored appid with the start of its earliest version."""
    return history.groupBy("appid").agg(F.min("valid_from").alias("first_from"))


def known_app_ids(history: DataFrame, day) -> DataFrame:
    """Distinct ids with a version starting before ``day``, active or not."""
    return history.filter(F.col("valid_from") < F.lit(day)).select("appid").distinct()


def _truncated_with_known(app_lists: DataFrame, valid: DataFrame, history: DataFrame,
                          pages: DataFrame | None = None) -> DataFrame:
    entries = truncate_by_rate(app_lists, valid, with_date=True, pages=pages)
    first = first_stored(history)
    joined = entries.join(first, "appid", "left")
    return joined.withColumn("known", F.coalesce(F.col("first_from") < F.col("list_date"), F.lit(False)))


def _new_from(t: DataFrame) -> DataFrame:
    return t.filter(~F.col("known")).groupBy("run_id", "appid").agg(F.min("pos").alias("first_pos"))


def _known_listed_from(t: DataFrame) -> DataFrame:
    return t.filter(F.col("known")).select("run_id", "appid").distinct()


def new_app_ids(app_lists: DataFrame, valid: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: distinct truncated-list ids never stored before the run's date, with their first position."""
    return _new_from(_truncated_with_known(app_lists, valid, history))


def known_listed_ids(app_lists: DataFrame, valid: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: distinct truncated-list ids already stored before the run's date."""
    return _known_listed_from(_truncated_with_known(app_lists, valid, history))


def known_counts(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: how many ids were stored before its list date (listed or not)."""
    per_day = first_stored(history).groupBy("first_from").agg(F.count(F.lit(1)).alias("n"))
    runs = list_runs(pages)
    # One row per distinct first-version day: bounded by the number of days, not by data size.
    joined = runs.join(F.broadcast(per_day), F.col("first_from") < F.col("list_date"), "left")
    return joined.groupBy("run_id").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("known"))


def _refresh_from(listed: DataFrame, pages: DataFrame, history: DataFrame, fraction: float) -> DataFrame:
    quota = known_counts(pages, history).select(
        "run_id", F.floor(F.col("known").cast("double") * F.lit(float(fraction))).alias("quota"))
    runs = list_runs(pages)
    keyed = listed.join(runs, "run_id").withColumn("h", F.xxhash64("appid", "list_date"))
    # A histogram of the hashes shows how far the quota reaches, so only the lowest ones are sorted.
    keyed = keyed.withColumn("bar", F.shiftright("h", _BAR_SHIFT))
    bars = keyed.groupBy("run_id", "bar").agg(F.count("*").alias("n"))
    lower = Window.partitionBy("run_id").orderBy("bar").rowsBetween(Window.unboundedPreceding, -1)
    reach = (bars.withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0))).join(quota, "run_id")
             .where("before < quota").groupBy("run_id").agg(F.max("bar").alias("last")))
    # One row per run.
    keyed = keyed.join(F.broadcast(reach), "run_id").where("bar <= last").drop("bar", "last")
    ranked = number_rows(keyed, ["run_id"], [F.col("h"), F.col("appid")], name="r")
    return ranked.join(quota, "run_id").filter(F.col("r") < F.col("quota")).select("run_id", "appid", "r")


def refresh_sample(app_lists: DataFrame, valid: DataFrame, history: DataFrame,
                   fraction: float = REFRESH_FRACTION) -> DataFrame:
    """Per run: floor(0.01 * known ids) of the known listed ids, chosen by a hash of id and run date.

    The choice is repeatable for the same inputs and rotates from day to day.
    """
    pages = valid_pages(app_lists)
    listed = written_once(_known_listed_from(_truncated_with_known(app_lists, valid, history, pages)), "known-listed")
    return _refresh_from(listed, pages, history, fraction)


def plan_work_list(app_lists: DataFrame, valid: DataFrame, history: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per run: the ids to fetch in order (seq from 0) with the reason: initial, new or refresh.

    Initial runs fetch the truncated list as it is, repeats kept. Other runs
    fetch new ids in list order, then the refresh sample. ``max_apps`` above 0
    keeps only the first ``max_apps`` rows, so refreshes are cut first.
    """
    # The run table has one row per run attempt.
    runs = F.broadcast(load_runs.select("run_id", "is_initial_load", "max_apps"))
    initial_runs = runs.filter(F.col("is_initial_load")).select("run_id")
    other_runs = runs.filter(~F.col("is_initial_load")).select("run_id")

    # One pass over lists, responses and history feeds every branch below.
    pages = valid_pages(app_lists)
    t = _truncated_with_known(app_lists, valid, history, pages).checkpoint()
    initial = (t.join(initial_runs, "run_id", "left_semi")
               .select("run_id", F.col("pos").alias("seq"), "appid", F.lit("initial").alias("reason")))

    fresh = _new_from(t).join(other_runs, "run_id", "left_semi")
    fresh = number_rows(fresh, ["run_id"], [F.col("first_pos")], name="seq")
    fresh_n = fresh.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_new"))
    new_rows = fresh.select("run_id", "seq", "appid", F.lit("new").alias("reason"))

    refresh = _refresh_from(_known_listed_from(t), pages, history, REFRESH_FRACTION)
    refresh = refresh.join(other_runs, "run_id", "left_semi")
    refresh = refresh.join(fresh_n, "run_id", "left").select(
        "run_id", (F.coalesce(F.col("n_new"), F.lit(0)) + F.col("r")).cast("bigint").alias("seq"),
        "appid", F.lit("refresh").alias("reason"))

    plan = initial.unionByName(new_rows).unionByName(refresh)
    capped = plan.join(runs.select("run_id", "max_apps"), "run_id", "left")
    keep = F.col("max_apps").isNull() | (F.col("max_apps") <= 0) | (F.col("seq") < F.col("max_apps"))
    return capped.filter(keep).select("run_id", F.col("seq").cast("bigint"), "appid", "reason")


def assign_batches(plan: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number consecutive runs of ``size`` planned ids from 1: batch = floor(seq / size) + 1."""
    return plan.select("run_id", "seq", "appid",
                       (F.floor(F.col("seq") / F.lit(size)) + 1).cast("int").alias("batch"))


def attach_payloads(plan: DataFrame, valid: DataFrame, app_lists: DataFrame) -> DataFrame:
    """Each planned id paired with every usable response landed for it on the run's list date."""
    runs = list_runs(app_lists)
    planned = plan.join(runs, "run_id")
    responses = valid.select("appid", F.col("load_date").alias("list_date"), "fetch_id")
    return planned.join(responses, ["appid", "list_date"], "inner").select("run_id", "seq", "appid", "fetch_id")
