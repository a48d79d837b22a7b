"""Cleaning of landed responses: hand-made edge cases and a brute-force check on the tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from ludica.operators import payloads as ops

DAY = dt.date(2025, 7, 20)


def frame(spark, bodies, status=200):
    rows = [Row(fetch_id=i, appid=1000 + i, load_date=DAY, run_id=1, http_status=status, payload=b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, appid bigint, load_date date, run_id bigint, "
                                       "http_status int, payload string")


def by_id(df):
    return {r["fetch_id"]: r.asDict() for r in df.collect()}


def test_invalid_bodies_are_dropped(spark):
    bodies = ["{}", "null", "[1]", "{oops", '{"appid":999999}', '{"appid":999999.0}', "", None,
              '{"a":1} trailing', "<html>busy</html>", '{"name":null}', ' {"appid": 5} ', '{"appid":"999999"}']
    kept = by_id(ops.valid_payloads(frame(spark, bodies)))
    assert sorted(kept) == [10, 11, 12]
    assert kept[10]["appid"] == 1010


def test_other_status_is_never_valid(spark):
    assert ops.valid_payloads(frame(spark, ['{"name":"x"}'], status=429)).count() == 0


def test_decode_reports_kinds(spark):
    bodies = ['{"a":1,"a":2}', "[1]", '"s"', "1.5", "true", "null", "", "{oops", '{"appid": 7}', '{"appid": 7.0}']
    got = by_id(ops.decode_payloads(frame(spark, bodies)))
    kinds = [got[i]["json_kind"] for i in range(len(bodies))]
    assert kinds == ["object", "array", "string", "number", "boolean", "null", None, None, "object", "object"]
    assert got[0]["key_count"] == 1
    assert got[8]["payload_appid"] == 7
    assert got[9]["payload_appid"] is None


def test_field_defaults(spark):
    body = {
        "name": "Alpha", "tags": {"Sci-fi": 1, "FPS": 9, "fps": 2}, "owners": "20,000 .. 50,000",
        "genre": "Action, ,Indie,", "languages": "English, ,French,", "price": "999", "initialprice": 999,
        "discount": "25", "developer": "", "score_rank": 0, "ccu": None,
    }
    other = {"name": "Beta", "owners": "500", "price": "Free to Play", "discount": "", "score_rank": "0",
             "publisher": None, "tags": [], "positive": 12}
    odd = {"name": 5, "owners": "many", "price": "free", "initialprice": "", "discount": "x", "score_rank": 98,
           "genre": None, "languages": ""}
    got = by_id(ops.clean_catalog(frame(spark, [json.dumps(body), json.dumps(other), json.dumps(odd)])))
    a, b, c = got[0], got[1], got[2]
    assert sorted(a["tags"]) == ["fps", "sci-fi"]
    assert (a["min_owners"], a["max_owners"]) == (20000, 50000)
    assert a["genre"] == ["Action", "", "Indie", ""]
    assert a["languages"] == ["English", "French"]
    assert a["price"] == pytest.approx(9.99) and a["initialprice"] == pytest.approx(9.99)
    assert a["discount"] == 25.0
    assert a["developer"] == "Unknown" and a["publisher"] == "Unknown"
    assert a["score_rank"] == "N/A"
    assert a["ccu"] is None and a["positive"] == 0
    assert (b["min_owners"], b["max_owners"]) == (500, 500)
    assert b["price"] == 0.0 and b["discount"] == 0.0 and b["initialprice"] == 0.0
    assert b["score_rank"] == "0" and b["publisher"] == "Unknown" and b["tags"] == []
    assert b["genre"] == [] and b["languages"] == []
    assert c["name"] is None and c["owners"] == "many"
    assert c["min_owners"] is None and c["max_owners"] is None
    assert c["price"] is None and c["initialprice"] is None and c["discount"] is None
    assert c["score_rank"] == "98" and c["genre"] == [] and c["languages"] == []
    absent = by_id(ops.clean_catalog(frame(spark, ['{"name": "Gamma"}'])))[0]
    assert absent["owners"] is None and (absent["min_owners"], absent["max_owners"]) == (0, 0)


def test_quarantine_lists_failing_fields(spark):
    odd = {"owners": None, "price": "free", "initialprice": "12", "discount": "x"}
    ok = {"owners": "1 .. 2", "price": 5, "discount": ""}
    rows = ops.quarantine_rows(ops.valid_payloads(frame(spark, [json.dumps(odd), json.dumps(ok)]))).collect()
    assert sorted((r["fetch_id"], r["field"], r["value"]) for r in rows) == [
        (0, "discount", '"x"'), (0, "owners", "null"), (0, "price", '"free"')]


# Reference cleaner written directly from the rules with Python's json module,
# used to check the Spark expressions on the real responses.
def _py_clean(body):
    d = json.loads(body)
    if not isinstance(d, dict) or not d or d.get("appid") == 999999:
        return None

    def num(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str):
            try:
                return float(v.strip())
            except ValueError:
                return None
        return None

    def price(k):
        if k not in d or d[k] is None or d[k] == "Free to Play":
            return 0.0
        v = num(d[k])
        return None if v is None else v / 100

    def split(k, drop):
        v = d.get(k)
        if v is None or v == "":
            return []
        parts = [p.strip() for p in v.split(",")]
        return [p for p in parts if p] if drop else parts

    def owners():
        if "owners" not in d:
            return (0, 0)
        v = d["owners"]
        if not isinstance(v, str):
            return (None, None)
        parts = v.replace(",", "").split(" .. ")
        try:
            lo = int(parts[0])
            hi = int(parts[1]) if len(parts) > 1 else lo
            return (lo, hi)
        except ValueError:
            return (None, None)

    def label(k, default, zero_is_missing=False):
        v = d.get(k)
        if v is None or v == "" or (zero_is_missing and not isinstance(v, (bool, str)) and v == 0):
            return default
        return v if isinstance(v, str) else json.dumps(v)

    tags = d.get("tags")
    return {
        "tags": sorted({t.lower() for t in tags}) if isinstance(tags, dict) else [],
        "owners": owners(), "genre": split("genre", False), "languages": split("languages", True),
        "price": price("price"), "initialprice": price("initialprice"),
        "discount": 0.0 if d.get("discount") in (None, "") else num(d["discount"]),
        "name": d.get("name") if isinstance(d.get("name"), str) else None,
        "owners_text": d.get("owners") if isinstance(d.get("owners"), str) else None,
        "developer": label("developer", "Unknown"), "publisher": label("publisher", "Unknown"),
        "score_rank": label("score_rank", "N/A", zero_is_missing=True),
        **{c: d.get(c, 0) for c in ("positive", "negative", "average_forever", "average_2weeks",
                                     "median_forever", "median_2weeks", "ccu")},
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_cleaner_on_tables(spark, data_dir, folder):
    payloads = spark.read.parquet(str(data_dir / folder / "app_payloads.parquet"))
    raw = {r["fetch_id"]: r for r in payloads.select("fetch_id", "http_status", "payload").collect()}
    got = by_id(ops.clean_catalog(payloads))
    expected = {}
    for fid, r in raw.items():
        if r["http_status"] != 200 or not r["payload"]:
            continue
        try:
            rec = _py_clean(r["payload"])
        except ValueError:
            continue
        if rec is not None:
            expected[fid] = rec
    assert set(got) == set(expected)
    for fid, e in expected.items():
        g = got[fid]
        assert sorted(g["tags"]) == e["tags"], fid
        assert (g["min_owners"], g["max_owners"]) == e["owners"], fid
        assert g["genre"] == e["genre"] and g["languages"] == e["languages"], fid
        for k in ("price", "initialprice", "discount"):
            assert (g[k] is None and e[k] is None) or g[k] == pytest.approx(e[k]), (fid, k)
        for k in ("positive", "negative", "average_forever", "average_2weeks", "median_forever",
                  "median_2weeks", "ccu", "name", "developer", "publisher", "score_rank"):
            assert g[k] == e[k], (fid, k, g[k], e[k])
        assert g["owners"] == e["owners_text"], fid


def test_strict_cleaning_raises_on_unreadable_values(spark):
    good = frame(spark, [json.dumps({"owners": "1 .. 2", "price": 5})])
    assert ops.clean_catalog(good, strict=True).count() == 1
    bad = frame(spark, [json.dumps({"owners": "many"})])
    with pytest.raises(ops.UnreadableFieldError):
        ops.clean_catalog(bad, strict=True)


def _py_decode(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return (None, None, None)
    if text is None:
        return (None, None, None)
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    kind = kinds.get(type(value), "number")
    own = value.get("appid") if isinstance(value, dict) else None
    own = own if isinstance(own, int) and not isinstance(own, bool) else None
    return (kind, len(value) if isinstance(value, dict) else None, own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_dir, folder):
    payloads = spark.read.parquet(str(data_dir / folder / "app_payloads.parquet"))
    got = {r["fetch_id"]: (r["json_kind"], r["key_count"], r["payload_appid"])
           for r in ops.decode_payloads(payloads).collect()}
    expected = {r["fetch_id"]: _py_decode(r["payload"]) for r in payloads.select("fetch_id", "payload").collect()}
    assert got == expected


def test_text_after_a_value_is_not_valid(spark):
    bodies = ['{"name":"a"}{"name":"b"}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},"end-of-body"]', ' {"name":"a"} ']
    got = by_id(ops.decode_payloads(frame(spark, bodies)))
    assert [got[i]["json_kind"] for i in range(len(bodies))] == [None, None, None, None, "object"]
    assert sorted(by_id(ops.valid_payloads(frame(spark, bodies)))) == [4]


def test_only_records_with_news_pass(spark):
    def body(**fields):
        return json.dumps({"name": "A", "tags": {"x": 1, "y": 2}, "genre": "Action", **fields})
    # (app, day, hour, status, body, whether it is news), in the order of their ids.
    responses = [
        (1, 2, 5, 200, body(), True), (1, 2, 5, 200, body(tags={"Y": 1, "X": 9}), False), (1, 2, 4, 200, body(name="a"), True),
        (1, 3, 1, 500, None, False), (1, 4, 1, 200, body(), False), (1, 5, 1, 200, body(name=None), True),
        (1, 6, 1, 200, body(name=None), False), (1, 7, 1, 200, body(), True),
        # Landed late: first by its date, with what the day after repeats.
        (2, 9, 1, 200, body(ccu=5), False), (2, 8, 9, 200, body(ccu=5), True), (3, 1, 1, 200, "{}", False)]
    rows = [(i, app, dt.date(2025, 7, day), 1, dt.datetime(2025, 7, 20, hour), status, text)
            for i, (app, day, hour, status, text, _) in enumerate(responses)]
    payloads = spark.createDataFrame(rows, "fetch_id bigint, appid bigint, load_date date, run_id bigint, "
                                           "fetched_at timestamp_ntz, http_status int, payload string")
    news = ops.changed_records(payloads)
    assert sorted(by_id(news)) == [i for i, response in enumerate(responses) if response[-1]]
    cleaned = ops.clean_catalog(payloads)
    assert news.columns == cleaned.columns and news.exceptAll(cleaned).count() == 0
