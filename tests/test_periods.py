"""Listing and sale periods against day-by-day counts over small tables with gaps, overlaps and failed fetches."""

import datetime as dt

from ludica.operators.history import catalog_as_of
from ludica.operators.periods import listing_periods, sale_periods
from tests.helpers import day, empty_history, history_rows

LISTS = "list_date date, applist struct<apps:array<struct<appid:long>>>"


def test_listing_periods(spark):
    pages = [(1, [1, 2]), (1, [2, 0]), (2, [1]), (3, []), (4, [1, 2, None]), (5, [0]), (7, [2])]
    lists = spark.createDataFrame([(day(d), ([(a,) for a in apps],)) for d, apps in pages] + [(day(6), None)], LISTS)
    got = sorted(map(tuple, listing_periods(lists).collect()), key=repr)
    # Days 3, 5 and 6 list nothing, so they end no series.
    assert got == [(1, day(1), day(4), day(7)), (2, day(1), day(1), day(2)), (2, day(4), day(7), None)]
    assert listing_periods(spark.createDataFrame([], LISTS)).count() == 0


def test_sale_periods_equal_the_days_on_sale(spark):
    versions = [
        # One within another, one that follows at once, a gap, and a version without a discount.
        (1, 1, 9, 5.0, 10.0), (1, 2, 4, 3.0, 50.0), (1, 9, 11, None, 20.0), (1, 13, 15, 8.0, 5.0), (1, 15, None, 1.0, 0.0),
        # No price, no days, and a sale that lasts.
        (2, 1, 3, None, 10.0), (2, 5, 5, 1.0, 90.0), (2, 6, 5, 1.0, 90.0), (2, 7, None, 2.0, 30.0), (2, 8, 9, 1.5, 10.0),
        (3, 1, None, 1.0, None)]
    history = history_rows(spark, [
        {"appid": a, "valid_from": day(s), "valid_to": e and day(e), "price": p, "discount": d} for a, s, e, p, d in versions])
    got = sale_periods(history).collect()
    assert len(got) == 4
    for date in (day(n) for n in range(1, 20)):
        on_sale = {r["appid"] for r in catalog_as_of(history, date).collect() if (r["discount"] or 0) > 0}
        running = [r["appid"] for r in got if r["sale_start"] <= date < (r["sale_end"] or dt.date.max)]
        assert sorted(running) == sorted(on_sale)
    assert {(r["appid"], r["sale_start"]): (r["sale_end"], r["lowest_price"], r["highest_discount"]) for r in got} == {
        (1, day(1)): (day(11), 3.0, 50.0), (1, day(13)): (day(15), 8.0, 5.0),
        (2, day(1)): (day(3), None, 10.0), (2, day(7)): (None, 1.5, 30.0)}
    assert sale_periods(empty_history(spark)).count() == 0
