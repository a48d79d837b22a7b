"""Physical plan checks: no Python in cleaning, no cartesian products, filters reach the scan."""

import io
import re
from contextlib import redirect_stdout

from ludica.plans import cleaning, history_reports, loads, recommendations, worklists


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_runs_without_python(spark, data_dir):
    text = plan_text(cleaning.clean_catalog(spark, str(data_dir / "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in text


def test_recommendation_has_no_cartesian_product(spark, data_dir):
    text = plan_text(recommendations.recommend_similar_games(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "TakeOrderedAndProject" in text or "WindowGroupLimit" in text


def test_staged_day_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(history_reports.scd2_merge(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(load_date,2025-07-20)" in text


def test_labels_read_only_needed_columns(spark, data_dir):
    text = plan_text(cleaning.fill_labels(spark, str(data_dir / "sf0.001")))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("fetched_at" not in line for line in read_schemas)


def scans(df, table: str) -> int:
    return sum(line.startswith("Location") and table in line for line in plan_text(df).splitlines())


def test_work_lists_read_the_app_lists_once_after_page_table_and_probe(spark, data_dir):
    assert scans(worklists.truncate_by_rate(spark, str(data_dir / "sf0.001")), "app_lists") == 1
    assert scans(worklists.plan_work_list(spark, str(data_dir / "sf0.001")), "app_lists") == 0


def test_close_only_merge_reads_its_tables_twice_after_finding_the_closing_rows(spark, data_dir):
    merged = history_reports.merge_close_only(spark, str(data_dir / "sf0.001"))
    assert scans(merged, "catalog_history") == 2 and scans(merged, "catalog_staging") == 1


def test_merge_reads_history_and_staging_once(spark, data_dir):
    merged = history_reports.scd2_merge(spark, str(data_dir / "sf0.001"))
    assert scans(merged, "catalog_history") == 1 and scans(merged, "catalog_staging") == 1


def test_a_replayed_day_reads_only_its_own_rows(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(loads.hops, "merge_changes", lambda history, staged: plans.append(plan_text(staged)))
    monkeypatch.setattr(loads.store, "publish_changes", lambda *args: None)
    loads.daily_history_replay(spark, str(data_dir / "sf0.001"))
    assert plans and all("PartitionFilters: [isnotnull(load_date" in text for text in plans)


def broadcast_keys(df) -> set[str]:
    """First key of every join that sends one side whole to all executors."""
    return set(re.findall(r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)#", plan_text(df)))


def test_prices_and_vectors_are_not_broadcast(spark, data_dir):
    # Only the offsets of row numbers are, one row for each partition.
    assert broadcast_keys(recommendations.cheaper_alternatives(spark, str(data_dir / "sf0.001"))) <= {"_part"}


def test_requests_and_names_are_not_broadcast(spark, data_dir):
    for job in (recommendations.find_game_by_name, recommendations.recommend_for_lookups):
        assert not broadcast_keys(job(spark, str(data_dir / "sf0.001")))


def test_scoring_reads_only_needed_columns_of_the_stored_catalog(spark, data_dir):
    current, _ = recommendations._vectors(spark, str(data_dir / "sf0.001"))
    assert "ReadSchema: struct<appid:bigint>" in plan_text(current.select("appid"))
