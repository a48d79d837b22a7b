"""Queries compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import duckdb
import pytest

from ludica.plans import cleaning, history_reports, monitoring, recommendations, worklists

CASES = [
    (worklists.known_app_ids, worklists.KNOWN_APP_IDS_SQL),
    (history_reports.catalog_as_of, history_reports.CATALOG_AS_OF_SQL),
    (history_reports.insert_new, history_reports.INSERT_NEW_SQL),
    (history_reports.review_changes, history_reports.REVIEW_CHANGES_SQL),
    (history_reports.price_changes, history_reports.PRICE_CHANGES_SQL),
    (history_reports.detect_changes, history_reports.DETECT_CHANGES_SQL),
    (history_reports.history_integrity_report, history_reports.HISTORY_INTEGRITY_REPORT_SQL),
    (worklists.read_app_list, worklists.READ_APP_LIST_SQL),
    (worklists.valid_app_list, worklists.VALID_APP_LIST_SQL),
    (worklists.probe_success_rate, worklists.PROBE_SUCCESS_RATE_SQL),
    (worklists.truncate_by_rate, worklists.TRUNCATE_BY_RATE_SQL),
    (worklists.new_app_ids, worklists.NEW_APP_IDS_SQL),
    (worklists.known_listed_ids, worklists.KNOWN_LISTED_IDS_SQL),
    (recommendations.find_game_by_name, recommendations.FIND_GAME_BY_NAME_SQL),
    (recommendations.game_name_choices, recommendations.GAME_NAME_CHOICES_SQL),
    (cleaning.valid_payloads, cleaning.VALID_PAYLOADS_SQL),
    (cleaning.fetch_outcomes, cleaning.FETCH_OUTCOMES_SQL),
    (history_reports.current_catalog, history_reports.CURRENT_CATALOG_SQL),
    (history_reports.close_changed, history_reports.CLOSE_CHANGED_SQL),
    (history_reports.catalog_diff, history_reports.CATALOG_DIFF_SQL),
    (history_reports.dedupe_staging, history_reports.DEDUPE_STAGING_SQL),
    (history_reports.merge_close_only, history_reports.MERGE_CLOSE_ONLY_SQL),
    (recommendations.feature_text, recommendations.FEATURE_TEXT_SQL),
    (recommendations.term_counts, recommendations.TERM_COUNTS_SQL),
    (recommendations.build_vocabulary, recommendations.BUILD_VOCABULARY_SQL),
    (recommendations.idf_weights, recommendations.IDF_WEIGHTS_SQL),
    (recommendations.tfidf_vectors, recommendations.TFIDF_VECTORS_SQL),
    (recommendations.cheaper_alternatives, recommendations.CHEAPER_ALTERNATIVES_SQL),
    (history_reports.sale_periods, history_reports.SALE_PERIODS_SQL),
    (history_reports.repair_history, history_reports.REPAIR_HISTORY_SQL),
    (worklists.app_listing_periods, worklists.APP_LISTING_PERIODS_SQL),
    (monitoring.catalog_trends, monitoring.CATALOG_TRENDS_SQL),
    (monitoring.requests_to_retry, monitoring.REQUESTS_TO_RETRY_SQL),
    (monitoring.reconcile_daily_loads, monitoring.RECONCILE_DAILY_LOADS_SQL),
]


def _normal(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _rows(records):
    return sorted((tuple(_normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    tables = data_dir / "sf0.01"
    con = duckdb.connect()
    for name in ("catalog_history", "catalog_staging", "app_lists", "name_lookups", "app_payloads", "stop_words"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables / (name + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = job(spark, str(tables)).collect()
    assert _rows(got) == _rows(expected)
