"""Properties of the one-pass merge on random small histories and stagings."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ludica.operators import history as ops
from tests.helpers import day, empty_history, history_rows, staging_rows

PRICES = st.sampled_from([1.0, 2.0, None])
NAMES = st.sampled_from(["a", "b", None])

staged_row = st.fixed_dictionaries({
    "appid": st.integers(1, 4), "load_date": st.integers(3, 9).map(day),
    "price": PRICES, "name": NAMES, "tags": st.sampled_from([["x", "y"], ["y", "x"], ["z"]]),
})
history_row = st.fixed_dictionaries({
    "appid": st.integers(1, 4), "valid_from": st.integers(1, 5).map(day), "price": PRICES,
    "closed": st.booleans(),
})


def _history(spark, rows):
    out = []
    for r in rows:
        closed = r["closed"]
        out.append({"appid": r["appid"], "valid_from": r["valid_from"], "price": r["price"],
                    "valid_to": day(r["valid_from"].day + 1) if closed else None, "is_active": not closed})
    return history_rows(spark, out) if out else empty_history(spark)


def _rows(df):
    return sorted((tuple(map(repr, r)) for r in df.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(hist=st.lists(history_row, max_size=4), staged=st.lists(staged_row, min_size=1, max_size=8))
def test_all_days_at_once_equals_day_by_day(spark, hist, staged):
    history = _history(spark, hist)
    staging = staging_rows(spark, staged)
    at_once = ops.merge_history(history, staging)
    step = history
    for d in sorted({r["load_date"] for r in staged}):
        step = spark.createDataFrame(ops.scd2_merge(step, staging, d).collect(), history.schema)
    assert _rows(at_once) == _rows(step)
    again = ops.merge_history(spark.createDataFrame(at_once.collect(), history.schema), staging)
    assert _rows(again) == _rows(at_once)
    open_before = {}
    for r in history.collect():
        if r["valid_to"] is None:
            open_before[r["appid"]] = open_before.get(r["appid"], 0) + 1
    opened = [r["appid"] for r in at_once.collect() if r["valid_to"] is None]
    for appid in set(opened):
        if open_before.get(appid, 0) <= 1:
            assert opened.count(appid) == 1, appid


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(hist=st.lists(history_row, max_size=4), staged=st.lists(staged_row, min_size=1, max_size=8))
def test_changed_apps_and_the_rest_are_the_merged_history(spark, hist, staged):
    old = spark.createDataFrame(ops.history_rows(_history(spark, hist)).collect(), empty_history(spark).schema)
    staging = staging_rows(spark, staged)
    changes = _rows(ops.merge_changes(old, staging))
    changed = {row[0] for row in changes}
    assert sorted(changes + [row for row in _rows(old) if row[0] not in changed]) == _rows(ops.merge_history(old, staging))
