"""Work lists: list flattening, probe, truncation, new and refresh ids, caps and batches."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ludica.operators import app_list, worklist
from ludica.operators.numbering import number_rows
from tests.helpers import history_rows

LIST_DAY = dt.date(2025, 7, 20)
LIST_SCHEMA = "page_id bigint, run_id bigint, list_date date, applist struct<apps: array<struct<appid: bigint>>>"
VALID_SCHEMA = "fetch_id bigint, appid bigint, load_date date, run_id bigint"


def lists(spark, runs: dict[int, list], page_size=500):
    rows = []
    for run_id, ids in runs.items():
        pages = [ids[i:i + page_size] for i in range(0, len(ids), page_size)] or [[]]
        for n, page in enumerate(pages):
            apps = [None if x == "null-entry" else {"appid": x} for x in page]
            rows.append((run_id * 1000 + n, run_id, LIST_DAY, {"apps": apps}))
    return spark.createDataFrame(rows, LIST_SCHEMA)


def valid(spark, ids):
    return spark.createDataFrame([(i, a, LIST_DAY, 1) for i, a in enumerate(ids)], VALID_SCHEMA)


def runs_table(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, is_initial_load boolean, max_apps bigint")


def test_entries_keep_order_and_bad_entries(spark):
    al = lists(spark, {1: [7, 0, None, "null-entry", 3, 7]}, page_size=2)
    full = [(r["pos"], r["appid"]) for r in app_list.read_app_list(al).orderBy("pos").collect()]
    assert full == [(0, 7), (1, 0), (2, None), (3, None), (4, 3), (5, 7)]
    dense = [(r["pos"], r["appid"]) for r in app_list.valid_app_list(al).orderBy("pos").collect()]
    assert dense == [(0, 7), (1, 3), (2, 7)]


def test_probe_and_truncation(spark):
    ids = list(range(1, 101))
    al = lists(spark, {1: ids, 2: list(range(1, 1001)), 3: []})
    v = valid(spark, ids[:58] + list(range(1, 71)))
    rates = {r["run_id"]: (r["sampled"], r["valid"], r["rate"]) for r in worklist.probe_success_rate(al, v).collect()}
    assert rates[1] == (100, 70, 0.7) and rates[2] == (100, 70, 0.7)
    kept = {r["run_id"]: r["count"] for r in worklist.truncate_by_rate(al, v).groupBy("run_id").count().collect()}
    assert rates[3] == (0, 0, 0.0) and 3 not in kept
    assert kept[1] == 100 and kept[2] == 1000


def test_rate_rounding_keeps_86(spark):
    ids = list(range(1, 101))
    al = lists(spark, {1: ids})
    v = valid(spark, ids[:58])
    assert worklist.truncate_by_rate(al, v).count() == 86
    al2 = lists(spark, {2: list(range(1, 1001))})
    v2 = valid(spark, list(range(1, 71)))
    assert worklist.truncate_by_rate(al2, v2).count() == 1000


def _plan_inputs(spark, known_ids, max_apps=None):
    listed = list(range(101, 401))
    al = lists(spark, {5: listed})
    v = valid(spark, listed)
    hist = history_rows(spark, [{"appid": a, "valid_from": dt.date(2025, 7, 1)} for a in known_ids])
    runs = runs_table(spark, [(5, False, max_apps)])
    return al, v, hist, runs


def test_refreshes_are_the_lowest_hashes(spark):
    listed = {1: list(range(1, 3001)), 2: list(range(2000, 2003)), 3: list(range(5000, 6000))}
    history = history_rows(spark, [{"appid": a, "valid_from": LIST_DAY - dt.timedelta(1)} for a in range(1, 4001)])
    app_lists, usable = lists(spark, listed), valid(spark, range(1, 3001))
    got = worklist.refresh_sample(app_lists, usable, history).select("run_id", "appid")
    known = worklist.known_listed_ids(app_lists, usable, history)
    lowest = Window.partitionBy("run_id").orderBy(F.xxhash64("appid", F.lit(LIST_DAY)), "appid")
    expected = known.withColumn("r", F.row_number().over(lowest)).where("r <= 40").drop("r")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
    assert got.groupBy("run_id").count().orderBy("run_id").collect() == [(1, 40), (2, 3)]


def test_plan_new_then_refresh(spark):
    al, v, hist, runs = _plan_inputs(spark, range(1, 251))
    plan = worklist.plan_work_list(al, v, hist, runs).orderBy("seq").collect()
    assert len(plan) == 152
    assert [r["appid"] for r in plan[:150]] == list(range(251, 401))
    assert [r["reason"] for r in plan[150:]] == ["refresh", "refresh"]
    assert all(101 <= r["appid"] <= 250 for r in plan[150:])
    assert [r["seq"] for r in plan] == list(range(152))


def test_plan_caps(spark):
    al, v, hist, runs = _plan_inputs(spark, range(1, 251), max_apps=151)
    plan = worklist.plan_work_list(al, v, hist, runs).collect()
    assert sorted(r["reason"] for r in plan).count("refresh") == 1 and len(plan) == 151
    al, v, hist, runs = _plan_inputs(spark, range(1, 251), max_apps=0)
    assert worklist.plan_work_list(al, v, hist, runs).count() == 152
    al, v, hist, runs = _plan_inputs(spark, range(1, 100))
    plan = worklist.plan_work_list(al, v, hist, runs).collect()
    assert all(r["reason"] == "new" for r in plan)


def test_batches(spark):
    plan = spark.range(450).select(F.lit(1).cast("bigint").alias("run_id"), F.col("id").alias("seq"),
                                   F.col("id").alias("appid"))
    counts = {r["batch"]: r["count"] for r in worklist.assign_batches(plan).groupBy("batch").count().collect()}
    assert counts == {1: 200, 2: 200, 3: 50}


def test_number_rows_matches_window(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"), F.col("id"))
    got = number_rows(df, ["g"], [F.col("h"), F.col("id")], name="rn", num_partitions=7)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")) - 1)
    assert got.select("g", "id", "rn").exceptAll(expected.select("g", "id", "rn")).count() == 0
    assert got.count() == 5000


def test_number_rows_with_adaptive_partitions_and_a_hot_group(spark):
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g"),
                                   F.col("id"))
    got = number_rows(df, ["g"], [F.col("id")], name="rn")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("id")) - 1)
    assert got.select("g", "id", "rn").exceptAll(expected.select("g", "id", "rn")).count() == 0


def test_every_usable_response_of_the_list_date_is_attached(spark):
    plan = spark.createDataFrame([(3, 0, 10), (3, 1, 20), (3, 2, 30)], "run_id long, seq long, appid long")
    other_day = LIST_DAY + dt.timedelta(days=1)
    valid = spark.createDataFrame([(1, 10, LIST_DAY, 3), (2, 10, LIST_DAY, 2), (3, 20, other_day, 3), (4, 99, LIST_DAY, 3)],
                                  VALID_SCHEMA)
    got = worklist.attach_payloads(plan, valid, lists(spark, {3: [10, 20, 30]})).collect()
    assert sorted(map(tuple, got)) == [(3, 0, 10, 1), (3, 0, 10, 2)]
