"""End-to-end loads agree with the operators they chain, after landing and staging round trips."""

import tempfile

from pyspark.sql import functions as F

from ludica.operators import history as hops
from ludica.operators import payloads as pops
from ludica.plans import loads
from ludica.schemas import STAGING_COLUMNS
from ludica.sources import tables_store as store
from ludica.sources.tables import read_table


def test_daily_load_equals_merge_of_cleaned_day(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    work = tempfile.mkdtemp(prefix="ludica-load-")
    run = loads.run_info(spark, tables, 3)
    got = loads.daily_catalog_load(spark, tables, 3, work_dir=work)
    history = read_table(spark, tables, "catalog_history")
    plan = loads.plan_run(spark, tables, run, history.filter(F.col("valid_from") < F.lit(run.run_date)))
    payloads = loads.day_payloads(spark, tables, run.run_date, plan)
    cleaned = pops.clean_catalog(payloads).select(*STAGING_COLUMNS)
    expected = hops.merge_history(history, cleaned)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    staged = store.read_staging(spark, f"{work}/staging")
    assert staged.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(staged).count() == 0
    again = loads.daily_catalog_load(spark, tables, 3, work_dir=work)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_initial_load_opens_one_version_per_app(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    got = loads.initial_catalog_load(spark, tables, 2, work_dir=tempfile.mkdtemp(prefix="ludica-init-"))
    rows = got.collect()
    run = loads.run_info(spark, tables, 2)
    assert rows and all(r["valid_from"] == run.run_date and r["valid_to"] is None and r["is_active"] for r in rows)
    assert len({r["appid"] for r in rows}) == len(rows)
