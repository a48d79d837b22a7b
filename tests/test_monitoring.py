"""Monitoring reports against plain counts over small tables with overlaps, ties and gaps."""

import datetime as dt

import pytest

from ludica.operators import trends
from ludica.operators.history import catalog_as_of
from ludica.schemas import ATTRIBUTE_COLUMNS
from tests.helpers import day, empty_history, history_rows, staging_rows


def test_trends_equal_the_catalog_of_each_day(spark):
    history = history_rows(spark, [
        # Overlapping versions of one app, one of them within another, and a repeated row.
        {"appid": 1, "valid_from": day(1), "valid_to": day(6), "price": 0.0},
        {"appid": 1, "valid_from": day(2), "valid_to": day(4), "price": 0.1, "discount": 50.0},
        {"appid": 1, "valid_from": day(2), "valid_to": day(4), "price": 0.1, "discount": 50.0},
        {"appid": 1, "valid_from": day(5), "valid_to": day(8), "price": 0.0, "positive": None},
        # A gap, an empty interval, one that ends before it starts, and an open version marked closed.
        {"appid": 2, "valid_from": day(3), "valid_to": day(5), "price": 0.2, "discount": 10.0},
        {"appid": 2, "valid_from": day(9), "valid_to": day(9)},
        {"appid": 2, "valid_from": day(9), "valid_to": day(7)},
        {"appid": 3, "valid_from": day(11), "price": None, "positive": None, "negative": None, "is_active": False},
        {"appid": None, "valid_from": day(11), "price": 4.0, "positive": 2},
    ])
    got = {r["day"]: r for r in trends.catalog_trends(history).collect()}
    assert sorted(got) == [day(n) for n in range(1, 12)]
    for date, row in got.items():
        valid = catalog_as_of(history, date).collect()
        prices = [r["price"] for r in valid if r["price"] is not None]
        assert row["apps"] == len({r["appid"] for r in valid} - {None})
        assert row["free_apps"] == len({r["appid"] for r in valid if r["price"] == 0})
        assert row["discounted_apps"] == len({r["appid"] for r in valid if (r["discount"] or 0) > 0} - {None})
        assert row["average_price"] == (pytest.approx(sum(prices) / len(prices)) if prices else None)
        for c in ("positive", "negative"):
            known = [r[c] for r in valid if r[c] is not None]
            assert row[c] == (sum(known) if known else None)
    assert trends.catalog_trends(empty_history(spark)).count() == 0


def test_retries_follow_the_latest_answer(spark):
    at = [dt.datetime(2025, 7, 20, h) for h in range(24)]
    rows = [(1, at[1], 429), (1, at[2], 200), (1, at[3], 500), (1, at[4], None), (1, at[4], None),  # failing since 3
            (2, at[1], 503), (2, at[2], 404),  # answered for good
            (3, at[5], None), (3, at[5], 200),  # answered at the same instant
            (4, at[9], 504), (4, at[7], 502),  # never answered
            (5, at[2], 200)]
    payloads = spark.createDataFrame(rows, "appid long, fetched_at timestamp_ntz, http_status int")
    got = {tuple(r) for r in trends.requests_to_retry(payloads).collect()}
    assert got == {(1, 3, at[3]), (4, 2, at[7])}


def test_reconciled_counts_obey_their_laws(spark):
    good = '{"name": "a"}'
    lists = spark.createDataFrame([(day(1), ([(1,), (2,), (2,), (0,), (None,), None],)), (day(2), ([],)), (day(3), (None,))],
                                  "list_date date, applist struct<apps:array<struct<appid:long>>>")
    payloads = spark.createDataFrame(
        [(1, day(1), 200, good), (1, day(1), 500, None), (2, day(1), 200, "[]"), (7, day(1), 200, good), (7, day(2), 200, good)],
        "appid long, load_date date, http_status int, payload string")
    staging = staging_rows(spark, [{"appid": a, "load_date": day(d)} for a, d in ((1, 1), (1, 1), (2, 1), (9, 4))])
    got = [tuple(r) for r in trends.reconcile_loads(lists, payloads, staging).orderBy("load_date").collect()]
    assert got == [(day(1), 2, 3, 2, 2, 1, 1, 1), (day(2), 0, 1, 1, 0, 1, 1, 0), (day(3), 0, 0, 0, 0, 0, 0, 0),
                   (day(4), 0, 0, 0, 1, 0, 0, 1)]
    assert all(usable <= requested and staged == usable - lost + unsourced
               for _, _, requested, usable, staged, _, lost, unsourced in got)


def test_blank_fields_are_counted(spark):
    cleaned = staging_rows(spark, [
        {"appid": 1, "name": None, "genre": [], "tags": [""], "developer": "Unknown", "score_rank": "N/A", "positive": 0, "load_date": day(1)},
        {"appid": 1, "name": "", "genre": [], "tags": ["a"], "developer": "unknown", "score_rank": "", "positive": None, "load_date": day(1)},
        {"appid": 2, "name": " ", "publisher": "Unknown", "score_rank": "5", "owners": None, "load_date": day(2)}])
    got = {(r["load_date"], r["field"]): (r["records"], r["nulls"], r["blanks"]) for r in trends.blank_fields(cleaned).collect()}
    assert sorted(got) == sorted((day(d), f) for d in (1, 2) for f in ATTRIBUTE_COLUMNS)
    first = {f: got[day(1), f] for f in ("name", "genre", "tags", "developer", "score_rank", "positive", "price")}
    assert first == {"name": (2, 1, 1), "genre": (2, 0, 2), "tags": (2, 0, 0), "developer": (2, 0, 1),
                     "score_rank": (2, 0, 2), "positive": (2, 1, 0), "price": (2, 0, 0)}
    assert [got[day(2), f] for f in ("name", "publisher", "owners")] == [(1, 0, 0), (1, 0, 1), (1, 1, 0)]
