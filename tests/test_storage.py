"""Zones, staging and versioned history: exact round trips and rerun behaviour."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ludica.operators import history as hops
from ludica.operators import payloads as pops
from ludica.plans import loads
from ludica.schemas import STAGING_COLUMNS
from ludica.sources import tables_store as store
from ludica.sources import zones
from tests.helpers import day, history_rows, staging_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ludica-test-")


def test_clean_zone_round_trip_and_rerun(spark):
    root = scratch() + "/clean"
    rows = staging_rows(spark, [{"appid": i, "name": None if i % 2 else f"n{i}", "load_date": day(20)}
                                for i in range(450)] + [{"appid": 9, "load_date": day(21)}])
    zones.write_clean_zone(rows, root)
    back = zones.read_clean_zone(spark, root, day(20))
    assert back.exceptAll(rows.filter(F.col("load_date") == day(20))).count() == 0
    assert back.count() == 450
    files = spark.read.text(root + "/load_date=2025-07-20").inputFiles()
    assert len(files) >= 3
    lines = spark.read.text(root + "/load_date=2025-07-20").collect()
    assert all('"name":null' in r.value or '"name":"n' in r.value for r in lines)
    zones.write_clean_zone(rows.filter(F.col("appid") < 10).filter(F.col("load_date") == day(20)), root)
    assert zones.read_clean_zone(spark, root, day(20)).count() == 10
    assert zones.read_clean_zone(spark, root, day(21)).count() == 1
    assert zones.read_clean_zone(spark, root, day(25)).count() == 0
    assert zones.read_clean_zone(spark, scratch() + "/missing", day(20)).count() == 0


def test_clean_zone_rejects_wrong_types(spark):
    root = scratch() + "/clean/load_date=2025-07-20"
    spark.createDataFrame([(json.dumps({"appid": "not a number"}),)], "value string").write.text(root)
    try:
        zones.read_clean_zone(spark, root.rsplit("/", 1)[0], day(20)).collect()
    except Exception as err:
        assert "appid" in str(err) or "FAILFAST" in str(err) or "Malformed" in str(err)
    else:
        raise AssertionError("a wrong type must fail the read")


def test_reclean_matches_cleaning(spark):
    bodies = [json.dumps({"name": "A", "price": "999", "tags": {"X": 1}}), json.dumps({"owners": "5"}), "[]"]
    payloads = spark.createDataFrame(
        [(i, 100 + i, day(20), 1, 200, b) for i, b in enumerate(bodies)],
        "fetch_id bigint, appid bigint, load_date date, run_id bigint, http_status int, payload string")
    root = scratch()
    zones.write_raw_zone(pops.raw_envelope(payloads).drop("fetch_id"), root + "/raw")
    again = loads.reclean_raw_zone(spark, root + "/raw", root + "/clean", day(19), day(21))
    direct = pops.clean_catalog(payloads).select(*STAGING_COLUMNS)
    assert again.count() == 2 and again.exceptAll(direct).count() == 0


def test_staging_day_replace_and_evolve(spark):
    root = scratch() + "/staging"
    store.replace_staging_days(spark, root, staging_rows(spark, [{"appid": 1, "load_date": day(19)},
                                                                  {"appid": 2, "load_date": day(20)}]))
    store.replace_staging_days(spark, root, staging_rows(spark, [{"appid": 3, "load_date": day(20)}]))
    assert sorted(r["appid"] for r in store.read_staging(spark, root).collect()) == [1, 3]
    extra = staging_rows(spark, [{"appid": 4, "load_date": day(21)}]).withColumn("userscore", F.lit(7).cast("bigint"))
    store.append_staging_evolving(spark, root, extra)
    merged = store.read_staging(spark, root)
    assert merged.columns[-2:] == ["load_date", "userscore"]
    assert {r["appid"]: r["userscore"] for r in merged.collect()} == {1: None, 3: None, 4: 7}


def land(root, date, lines):
    """Made-up cleaned records as they land: JSON lines in the day's folder."""
    folder = Path(root) / f"load_date={date.isoformat()}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part-0.json").write_text("".join(json.dumps(line) + "\n" for line in lines))


def test_landed_files_bring_their_own_fields(spark):
    clean, staging = scratch() + "/clean", scratch() + "/staging"
    store.replace_staging_days(spark, staging, staging_rows(spark, [
        {"appid": 1, "load_date": day(1)}, {"appid": 1, "load_date": day(1)}, {"appid": 2, "load_date": day(2)},
        {"appid": 3, "load_date": day(4)}]))
    land(clean, day(2), [{"appid": 5, "price": 7, "name": "2025-01-01"}, {"appid": 5, "price": 7, "name": "2025-01-01"}])
    # New fields of a day come by their first place in a line, then by name.
    land(clean, day(3), [{"appid": 6, "votes": 3, "free": None, "late": None}, {"appid": 7, "free": True, "kinds": ["a"]}])
    land(clean, day(5), [{"appid": 8, "votes": 2.5, "late": "x"}])
    days = [day(2), day(3), day(4), day(5)]
    for _ in range(2):
        got = loads.stage_landed_days(spark, clean, staging, days)
        assert got.columns == [*STAGING_COLUMNS, "free", "votes", "kinds", "late"]
        assert dict(got.dtypes) | {"price": "double", "votes": "double", "free": "boolean", "kinds": "array<string>"} == dict(got.dtypes)
        rows = sorted((r["load_date"].day, r["appid"], r["price"], r["votes"], r["free"], r["late"]) for r in got.collect())
        assert rows == [(1, 1, 9.99, None, None, None), (1, 1, 9.99, None, None, None), (2, 5, 7.0, None, None, None),
                        (2, 5, 7.0, None, None, None), (3, 6, None, 3.0, None, None), (3, 7, None, None, True, None),
                        (5, 8, None, 2.5, None, "x")]
    assert loads.stage_landed_days(spark, clean, staging, []).count() == 7


def test_landed_values_of_a_wrong_type_leave_the_day_as_it_was(spark):
    clean, staging = scratch() + "/clean", scratch() + "/staging"
    store.replace_staging_days(spark, staging, staging_rows(spark, [{"appid": 1, "load_date": day(1)}]))
    for line in ({"appid": "one"}, {"AppId": 1}):
        land(clean, day(1), [line])
        with pytest.raises(Exception):
            loads.stage_landed_days(spark, clean, staging, [day(1)])
        assert [r["appid"] for r in store.read_staging(spark, staging).collect()] == [1]


def test_history_versions_publish_only_when_complete(spark):
    root = scratch() + "/history"
    assert store.read_history(spark, root).count() == 0
    first = history_rows(spark, [{"appid": 1, "valid_from": day(1)}, {"appid": 1, "valid_from": day(1)},
                                 {"appid": 2, "valid_from": day(3)}])
    store.publish_history(spark, root, first)
    history_rows(spark, [{"appid": 9, "valid_from": day(9)}]).write.parquet(root + "/v=999999999999999-partial")
    back = store.read_history(spark, root)
    assert back.count() == 3 and back.exceptAll(first).count() == 0
    files = spark.read.parquet(store.published_version(spark, root)).inputFiles()
    assert any("valid_from=2025-07-01" in f for f in files)
    assert dt.date(2025, 7, 3) in {r["valid_from"] for r in back.collect()}


def test_a_day_writes_only_the_apps_it_changes(spark, monkeypatch):
    root = scratch() + "/history"
    start = history_rows(spark, [{"appid": a, "valid_from": day(1), "price": 1.0} for a in range(1, 40)])
    store.publish_history(spark, root, start)
    monkeypatch.setattr(store, "FOLD_SHARE", 1000)
    monkeypatch.setattr(store, "FOLD_CHANGES", 3)
    expected = start
    # Two apps get another price and one is new; then nothing changes; then one of them changes again.
    for date, prices, written in ((3, {1: 2.0, 2: 2.0, 3: 1.0, 99: 5.0}, {1, 2, 99}), (4, {1: 2.0, 5: 1.0}, None), (5, {1: 3.0}, {1})):
        staged = staging_rows(spark, [{"appid": a, "price": p, "load_date": day(date)} for a, p in prices.items()])
        before = store.published_changes(spark, root)
        store.publish_changes(spark, root, hops.merge_changes(store.read_history(spark, root), staged))
        new = [path for path in store.published_changes(spark, root) if path not in before]
        assert [{r["appid"] for r in spark.read.parquet(path).collect()} for path in new] == ([written] if written else [])
        expected = hops.merge_history(expected, staged)
        got = store.read_history(spark, root)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert store.read_history(spark, root, active_only=True).count() == 40
    version = store.published_version(spark, root)
    store.publish_changes(spark, root, history_rows(spark, [{"appid": 7, "valid_from": day(6)}]))
    assert store.published_version(spark, root) != version and store.published_changes(spark, root) == []
    got = {(r["appid"], r["valid_from"]) for r in store.read_history(spark, root).collect()}
    assert got == {(r["appid"], r["valid_from"]) for r in expected.where("appid <> 7").collect()} | {(7, day(6))}


def test_day_replacement_empties_a_day(spark):
    work = scratch()
    rows = staging_rows(spark, [{"appid": 1, "load_date": day(20)}, {"appid": 2, "load_date": day(21)}])
    store.replace_staging_days(spark, work + "/staging", rows)
    store.replace_staging_day(spark, work + "/staging", day(20), rows.filter("appid = 99"))
    assert [r["appid"] for r in store.read_staging(spark, work + "/staging").collect()] == [2]
    zones.write_zone_day(rows.filter("appid = 1"), work + "/clean", day(20), keep_nulls=True)
    zones.write_zone_day(rows.filter("appid = 99"), work + "/clean", day(20), keep_nulls=True)
    assert zones.read_clean_zone(spark, work + "/clean", day(20)).count() == 0


def landed(spark, folder, body):
    """A tables folder whose only response of 20 July has the given body."""
    rows = [(1, 5, day(20), 1, 200, body)]
    schema = "fetch_id long, appid long, load_date date, run_id long, http_status int, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/app_payloads.parquet")
    staging_rows(spark, [{"appid": 7, "load_date": day(20)}, {"appid": 8, "load_date": day(21)}]).write.parquet(
        f"{folder}/catalog_staging.parquet")
    return folder


def test_a_rerun_without_valid_responses_empties_the_day(spark):
    full, nothing = landed(spark, scratch() + "/t", '{"name": "a"}'), landed(spark, scratch() + "/t", "{}")
    for write in (loads.write_raw_zone, loads.write_clean_zone):
        work = scratch()
        assert write(spark, full, day(20), work).count() == 1
        assert write(spark, nothing, day(20), work).count() == 0
    work = scratch()
    assert {r["appid"] for r in loads.load_staging_day(spark, full, day(20), work).collect()} == {5, 8}
    assert {r["appid"] for r in loads.load_staging_day(spark, nothing, day(20), work).collect()} == {8}


def test_recleaning_empties_days_without_usable_records(spark):
    raw, clean = scratch() + "/raw", scratch() + "/clean"
    records = spark.createDataFrame([(5, "a", '{"name": "a"}', day(20)), (5, "a", "{}", day(21))],
                                    "appid long, name string, data string, load_date date")
    zones.write_raw_zone(records, raw)
    zones.write_clean_zone(staging_rows(spark, [{"appid": 9, "load_date": day(n)} for n in (20, 21, 22)]), clean)
    got = loads.reclean_raw_zone(spark, raw, clean, day(20), day(21)).collect()
    assert [(r["appid"], r["load_date"]) for r in got] == [(5, day(20))]
    assert zones.read_clean_zone(spark, clean, day(22)).count() == 1
