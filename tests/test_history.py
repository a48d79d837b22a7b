"""Type 2 history: the three-day scenario, the as-written merge and the history reports."""

import datetime as dt

from ludica.operators import history as ops
from tests.helpers import day, empty_history, history_rows, staging_rows


def three_days(spark):
    rows = [
        {"appid": 10, "price": 9.99, "load_date": day(19)},
        {"appid": 10, "price": 4.99, "load_date": day(20)},
        {"appid": 10, "price": 9.99, "load_date": day(21)},
        {"appid": 20, "load_date": day(19)},
        {"appid": 20, "load_date": day(20)},
        {"appid": 30, "name": None, "load_date": day(19)},
        {"appid": 30, "name": "Gamma", "load_date": day(20)},
        {"appid": 40, "tags": ["a", "b"], "load_date": day(19)},
        {"appid": 40, "tags": ["b", "a"], "load_date": day(20)},
        {"appid": 50, "load_date": day(19)},
        {"appid": 60, "load_date": day(20)},
    ]
    return staging_rows(spark, rows)


def versions(df):
    return sorted((r["appid"], r["valid_from"], r["valid_to"], r["is_active"], r["price"], r["name"])
                  for r in df.collect())


def test_scd2_day_by_day(spark):
    staging = three_days(spark)
    hist = empty_history(spark)
    for n in (19, 20, 21):
        hist = spark.createDataFrame(ops.scd2_merge(hist, staging, day(n)).collect(), hist.schema)
    got = versions(hist)
    assert len(got) == 9
    assert sum(1 for v in got if v[3]) == 6
    assert [v[:5] for v in got if v[0] == 10] == [
        (10, day(19), day(20), False, 9.99), (10, day(20), day(21), False, 4.99), (10, day(21), None, True, 9.99)]
    assert [v[5] for v in got if v[0] == 30] == [None, "Gamma"]
    assert [v[1:4] for v in got if v[0] == 40] == [(day(19), None, True)]
    as_of = ops.catalog_as_of(hist, day(20)).collect()
    assert len(as_of) == 6
    assert [r["price"] for r in as_of if r["appid"] == 10] == [4.99]


def test_all_days_at_once_equals_day_by_day_and_replay_is_idempotent(spark):
    staging = three_days(spark)
    once = ops.merge_history(empty_history(spark), staging)
    assert len(versions(once)) == 9
    again = ops.merge_history(spark.createDataFrame(once.collect(), once.schema), staging)
    assert versions(again) == versions(once)


def test_late_and_same_day_rows(spark):
    hist = history_rows(spark, [
        {"appid": 1, "price": 1.0, "valid_from": day(10)},
        {"appid": 2, "price": 1.0, "valid_from": day(10), "valid_to": day(15), "is_active": False},
    ])
    staging = staging_rows(spark, [
        {"appid": 1, "price": 2.0, "load_date": day(5)},
        {"appid": 1, "price": 3.0, "load_date": day(10)},
        {"appid": 2, "price": 5.0, "load_date": day(12)},
        {"appid": 2, "price": 6.0, "load_date": day(16)},
    ])
    got = versions(ops.merge_history(hist, staging))
    assert (1, day(10), None, True, 3.0, "App") in got
    assert (2, day(16), None, True, 6.0, "App") in got
    assert len(got) == 3


def test_dedupe_keeps_greatest_row(spark):
    staging = staging_rows(spark, [
        {"appid": 1, "name": None, "load_date": day(1)},
        {"appid": 1, "name": "b", "load_date": day(1)},
        {"appid": 1, "name": "b", "genre": ["A", "B"], "load_date": day(1)},
        {"appid": 1, "name": "a", "load_date": day(1)},
    ])
    rows = ops.dedupe_staging(staging).collect()
    assert len(rows) == 1 and rows[0]["name"] == "b" and rows[0]["genre"] == ["Action"]


def test_close_only_merge_as_written(spark):
    staging = three_days(spark)
    hist = empty_history(spark)
    for n in (19, 20, 21):
        hist = spark.createDataFrame(ops.merge_close_only(hist, staging, day(n)).collect(), hist.schema)
    got = versions(hist)
    assert len(got) == 6
    assert sum(1 for v in got if v[3]) == 4
    assert [v[1:4] for v in got if v[0] == 40] == [(day(19), day(20), False)]
    assert [v[5] for v in got if v[0] == 30] == [None]


def test_close_only_merge_fails_on_two_closing_rows(spark):
    hist = history_rows(spark, [{"appid": 1, "price": 1.0, "valid_from": day(1)}])
    staging = staging_rows(spark, [{"appid": 1, "price": 2.0, "load_date": day(2)},
                                   {"appid": 1, "price": 3.0, "load_date": day(2)}])
    assert ops.merge_close_only(hist, staging, day(2)).count() == 0
    assert ops.close_only_violations(hist, staging, day(2)).count() == 1


def test_detect_changes_both_rules(spark):
    hist = history_rows(spark, [{"appid": 1, "name": None, "tags": ["a", "b"], "valid_from": day(1)}])
    staging = staging_rows(spark, [{"appid": 1, "name": "x", "tags": ["b", "a"], "load_date": day(2)},
                                   {"appid": 1, "name": None, "tags": ["b", "a"], "load_date": day(2)}])
    got = sorted((r["changed_as_written"], r["changed_null_safe"])
                 for r in ops.detect_changes(hist, staging, day(2)).collect())
    assert got == [(True, False), (True, True)]


def test_integrity_report(spark):
    hist = history_rows(spark, [
        {"appid": 1, "valid_from": day(1)},
        {"appid": 1, "valid_from": day(1)},
        {"appid": 2, "valid_from": day(1), "valid_to": day(5), "is_active": False},
        {"appid": 2, "valid_from": day(3), "valid_to": day(4), "is_active": True},
        {"appid": 3, "valid_from": day(5), "valid_to": day(5), "is_active": False},
        {"appid": 3, "valid_from": day(6)},
    ])
    got = {(r["appid"], r["problem"]): r["rows"] for r in ops.history_integrity_report(hist).collect()}
    assert got == {
        (1, "duplicate_row"): 2, (1, "several_open"): 2, (1, "overlap"): 2,
        (2, "no_open"): 2, (2, "overlap"): 2, (2, "flag_mismatch"): 1,
        (3, "bad_interval"): 1,
    }


def test_price_changes_and_diff(spark):
    hist = history_rows(spark, [
        {"appid": 1, "price": 1.0, "valid_from": day(1), "valid_to": day(5), "is_active": False},
        {"appid": 1, "price": 2.0, "valid_from": day(5), "positive": 7},
        {"appid": 2, "valid_from": day(6)},
    ])
    changes = ops.price_changes(hist).collect()
    assert [(r["appid"], r["changed_on"], r["old_price"], r["new_price"]) for r in changes] == [(1, day(5), 1.0, 2.0)]
    diff = {r["appid"]: r["status"] for r in ops.catalog_diff(hist, day(2), day(6)).collect()}
    assert diff == {1: "changed", 2: "added"}
    current = {r["appid"]: r["valid_from"] for r in ops.current_catalog(hist).collect()}
    assert current == {1: day(5), 2: day(6)}
    assert dt.date(2025, 7, 5) == current[1]


def test_unchanged_latest_keeps_its_flag(spark):
    hist = history_rows(spark, [{"appid": 1, "price": 1.0, "valid_from": day(1), "is_active": False},
                                {"appid": 2, "price": 1.0, "valid_from": day(2), "is_active": False}])
    staging = staging_rows(spark, [{"appid": 1, "price": 1.0, "load_date": day(3)},
                                   {"appid": 2, "price": 5.0, "load_date": day(2)}])
    got = {(r["appid"], r["valid_from"]): (r["is_active"], r["price"])
           for r in ops.merge_history(hist, staging).collect()}
    assert got == {(1, day(1)): (False, 1.0), (2, day(2)): (False, 5.0)}


def test_genre_overview_against_brute_force(spark):
    rows = [{"appid": i, "genre": g, "price": p, "positive": pos, "negative": neg, "valid_from": day(1)}
            for i, (g, p, pos, neg) in enumerate([
                (["Action", " Indie", ""], 0.0, 10, 0), (["Action"], 4.99, 3, 1),
                (["Indie", "Indie"], 9.99, 0, 0), ([], 1.0, 1, 1)])]
    hist = history_rows(spark, rows)
    got = {r["genre"]: (r["apps"], r["free_apps"], r["median_price"], r["positive_share"])
           for r in ops.genre_overview(ops.current_catalog(hist)).collect()}
    assert got == {"Action": (2, 1, 0.0, 13 / 14), "Indie": (2, 1, 0.0, 1.0)}


def test_closed_latest_with_older_open_version_is_left_alone(spark):
    hist = history_rows(spark, [
        {"appid": 1, "price": 1.0, "valid_from": day(1)},
        {"appid": 1, "price": 2.0, "valid_from": day(5), "valid_to": day(6), "is_active": False},
        {"appid": 2, "price": 2.0, "valid_from": day(5), "valid_to": day(6), "is_active": False},
    ])
    staging = staging_rows(spark, [{"appid": 1, "price": 3.0, "load_date": day(8)},
                                   {"appid": 2, "price": 3.0, "load_date": day(8)}])
    got = versions(ops.merge_history(hist, staging))
    assert [v[:5] for v in got if v[0] == 1] == [(1, day(1), None, True, 1.0), (1, day(5), day(6), False, 2.0)]
    assert [v[:5] for v in got if v[0] == 2] == [(2, day(5), day(6), False, 2.0), (2, day(8), None, True, 3.0)]


def test_match_staging_flags_known_keys(spark):
    hist = history_rows(spark, [{"appid": 1, "valid_from": day(1), "valid_to": day(2), "is_active": False}])
    hist = hist.unionByName(history_rows(spark, [
        {"appid": 3, "valid_from": day(1), "valid_to": day(2), "is_active": False}, {"appid": 3, "valid_from": day(2)}]))
    staging = staging_rows(spark, [{"appid": a, "load_date": day(3)} for a in (1, 2, 2, 3)])
    got = sorted((r["appid"], r["matched"], r["has_active"]) for r in ops.match_staging(hist, staging).collect())
    assert got == [(1, True, False), (2, False, False), (2, False, False), (3, True, True)]


def test_versions_that_share_a_start_survive_the_merge(spark):
    history = history_rows(spark, [
        {"appid": 1, "valid_from": day(1), "valid_to": day(2), "is_active": False, "price": 1.0},
        {"appid": 1, "valid_from": day(1), "valid_to": day(3), "is_active": False, "price": 2.0},
        {"appid": 1, "valid_from": day(1), "name": None, "price": 3.0},
        {"appid": 2, "valid_from": day(1)},
    ])
    merged = ops.scd2_merge(history, staging_rows(spark, [{"appid": 1, "load_date": day(5), "price": 4.0}]), day(5))
    got = sorted((r["appid"], r["price"], r["valid_to"]) for r in merged.where("appid = 1 and not is_active").collect())
    assert got == [(1, 1.0, day(2)), (1, 2.0, day(3)), (1, 3.0, day(5))]
    assert merged.where("is_active").count() == 2


def test_review_share_counts_the_same_apps_above_and_below(spark):
    current = history_rows(spark, [
        {"appid": 1, "valid_from": day(1), "positive": 9, "negative": 1},
        {"appid": 2, "valid_from": day(1), "positive": 100, "negative": None},
    ])
    assert ops.genre_overview(current).first()["positive_share"] == 0.9


def test_repaired_history_is_clean_and_stable(spark):
    hist = history_rows(spark, [
        {"appid": 1, "valid_from": day(1), "valid_to": day(5), "is_active": False},
        {"appid": 1, "valid_from": day(7)},
        # Repeats, an overlap, two open versions, a shared start and a wrong flag.
        {"appid": 2, "valid_from": day(1)}, {"appid": 2, "valid_from": day(1)}, {"appid": 2, "valid_from": day(1)},
        {"appid": 2, "valid_from": day(3), "valid_to": day(9), "is_active": True},
        {"appid": 2, "valid_from": day(3), "valid_to": day(4), "name": "Zed", "is_active": False},
        {"appid": 2, "valid_from": day(6), "name": "A"}, {"appid": 2, "valid_from": day(6), "name": "B"},
        # Nothing but a version that holds on no day.
        {"appid": 3, "valid_from": day(4), "valid_to": day(4)}])
    repaired, removed = ops.repair_history(hist)
    rows = {(r["appid"], r["valid_from"]): (r["valid_to"], r["name"], r["is_active"]) for r in repaired.collect()}
    assert rows == {(1, day(1)): (day(5), "App", False), (1, day(7)): (None, "App", True),
                    (2, day(1)): (day(3), "App", False), (2, day(3)): (day(6), "App", False), (2, day(6)): (None, "B", True)}
    assert sorted((r["appid"], r["valid_from"], r["name"]) for r in removed.collect()) == [
        (2, day(1), "App"), (2, day(1), "App"), (2, day(3), "Zed"), (2, day(6), "A"), (3, day(4), "App")]
    assert {r["problem"] for r in ops.history_integrity_report(repaired).collect()} <= {"no_open"}
    again, nothing = ops.repair_history(repaired)
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == nothing.count() == 0
