"""Streaming jobs: late files, restarts and arrival order do not change the result."""

import datetime as dt
import json
import tempfile

from ludica.operators import history as hops
from ludica.operators import payloads as pops
from ludica.schemas import STAGING_COLUMNS
from ludica.streaming.clean_stream import start_clean_stream
from ludica.streaming.history_stream import read_upserted_history, start_history_upsert
from tests.helpers import day, history_rows, staging_rows

PAYLOAD_DDL = ("fetch_id bigint, appid bigint, load_date date, run_id bigint, fetched_at timestamp_ntz, "
               "http_status int, payload string")


def test_clean_stream_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="ludica-stream-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    rows = [(i, 100 + i, day(20 + i % 3), 1, dt.datetime(2025, 7, 20 + i % 5), 200,
             json.dumps({"name": f"n{i}", "price": i}) if i % 4 else "{}") for i in range(40)]
    frame = spark.createDataFrame(rows, PAYLOAD_DDL)
    frame.filter("fetch_id < 20").write.parquet(landing, mode="append")
    start_clean_stream(spark, landing, sink, ckpt, files_per_batch=1).awaitTermination()
    frame.filter("fetch_id >= 20").write.parquet(landing, mode="append")
    start_clean_stream(spark, landing, sink, ckpt, files_per_batch=1).awaitTermination()
    start_clean_stream(spark, landing, sink, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(sink).select("fetch_id", *STAGING_COLUMNS)
    expected = pops.clean_catalog(frame)
    assert got.count() == 30
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_history_upsert_any_order_equals_backfill(spark):
    work = tempfile.mkdtemp(prefix="ludica-upsert-")
    base = f"{work}/base"
    history_rows(spark, [{"appid": 1, "price": 1.0, "valid_from": day(1)},
                         {"appid": 2, "price": 1.0, "valid_from": day(1)}]).write.parquet(base)
    staged = staging_rows(spark, [
        {"appid": 1, "price": 2.0, "load_date": day(5)},
        {"appid": 1, "price": 3.0, "load_date": day(7)},
        {"appid": 1, "price": 2.0, "load_date": day(3)},
        {"appid": 3, "price": 9.0, "load_date": day(6)},
        {"appid": 2, "price": 1.0, "load_date": day(4)},
    ])
    source = f"{work}/source"
    for appid_day in [(1, day(7)), (3, day(6)), (1, day(3)), (2, day(4)), (1, day(5))]:
        staged.filter(f"appid = {appid_day[0]} and load_date = '{appid_day[1]}'").write.parquet(source, mode="append")
    start_history_upsert(spark, source, base, work, f"{work}/ckpt", files_per_batch=2).awaitTermination()
    start_history_upsert(spark, source, base, work, f"{work}/ckpt", files_per_batch=2).awaitTermination()
    got = read_upserted_history(spark, work)
    expected = hops.merge_history(spark.read.parquet(base), staged)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.count() == 5
