"""Work-list jobs over a folder of input tables (app lists, responses, history, runs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ludica.operators import app_list, periods, worklist
from ludica.operators.payloads import valid_payloads
from ludica.plans.cleaning import VALID_PAYLOADS_SQL
from ludica.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    lists = read_table(spark, root, "app_lists")
    valid = valid_payloads(read_table(spark, root, "app_payloads"))
    history = read_table(spark, root, "catalog_history")
    return lists, valid, history


def read_app_list(spark: SparkSession, root: str) -> DataFrame:
    return app_list.read_app_list(read_table(spark, root, "app_lists"))


def valid_app_list(spark: SparkSession, root: str) -> DataFrame:
    return app_list.valid_app_list(read_table(spark, root, "app_lists"))


def app_listing_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each app joined and left the store's list."""
    return periods.listing_periods(read_table(spark, root, "app_lists"))


def probe_success_rate(spark: SparkSession, root: str) -> DataFrame:
    lists, valid, _ = _inputs(spark, root)
    return worklist.probe_success_rate(lists, valid)


def truncate_by_rate(spark: SparkSession, root: str) -> DataFrame:
    lists, valid, _ = _inputs(spark, root)
    return worklist.truncate_by_rate(lists, valid)


def known_app_ids(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 7, 19)) -> DataFrame:
    return worklist.known_app_ids(read_table(spark, root, "catalog_history"), day)


def new_app_ids(spark: SparkSession, root: str) -> DataFrame:
    return worklist.new_app_ids(*_inputs(spark, root))


def known_listed_ids(spark: SparkSession, root: str) -> DataFrame:
    return worklist.known_listed_ids(*_inputs(spark, root))


def refresh_sample(spark: SparkSession, root: str) -> DataFrame:
    return worklist.refresh_sample(*_inputs(spark, root)).select("run_id", "appid")


def plan_work_list(spark: SparkSession, root: str) -> DataFrame:
    return worklist.plan_work_list(*_inputs(spark, root), read_table(spark, root, "load_runs"))


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    return worklist.assign_batches(plan_work_list(spark, root))


def attach_payloads(spark: SparkSession, root: str) -> DataFrame:
    lists, valid, history = _inputs(spark, root)
    plan = worklist.plan_work_list(lists, valid, history, read_table(spark, root, "load_runs"))
    return worklist.attach_payloads(plan, valid, lists)


# Reference SQL: ids with a version starting before 2025-07-19.
KNOWN_APP_IDS_SQL = """
SELECT DISTINCT appid FROM catalog_history WHERE valid_from < DATE '2025-07-19'
"""

# Reference SQL: every entry of every run's list, numbered from 0 across its pages in page order.
READ_APP_LIST_SQL = """
WITH pages AS (
  SELECT run_id, page_id, applist.apps AS apps,
         coalesce(sum(len(applist.apps)) OVER (PARTITION BY run_id ORDER BY page_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_pos
  FROM app_lists
), entries AS (
  SELECT run_id, first_pos, apps, unnest(range(len(apps))) AS i FROM pages
)
SELECT run_id, first_pos + i AS pos, apps[i + 1].appid AS appid FROM entries
"""

# Reference SQL: each run's entries without missing or zero ids, renumbered densely from 0.
VALID_APP_LIST_SQL = """
WITH pages AS (
  SELECT run_id, page_id,
         list_filter(applist.apps, lambda e: e IS NOT NULL AND e.appid IS NOT NULL AND e.appid <> 0) AS apps
  FROM app_lists
), offsets AS (
  SELECT run_id, apps, coalesce(sum(len(apps)) OVER (PARTITION BY run_id ORDER BY page_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_pos
  FROM pages
), entries AS (
  SELECT run_id, first_pos, apps, unnest(range(len(apps))) AS i FROM offsets
)
SELECT run_id, first_pos + i AS pos, apps[i + 1].appid AS appid FROM entries
"""

_LIST_STEPS = """
WITH vl AS ({valid_list}),
runs AS (SELECT DISTINCT run_id, list_date FROM app_lists),
keys AS (SELECT DISTINCT appid, load_date FROM ({valid_payloads})),
sample AS (SELECT vl.*, runs.list_date FROM vl JOIN runs USING (run_id) WHERE pos < 100),
probe_counts AS (
  SELECT run_id, count(*) AS sampled,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM keys k WHERE k.appid = sample.appid
                                         AND k.load_date = sample.list_date)) AS valid
  FROM sample GROUP BY run_id
),
probe AS (
  SELECT runs.run_id, coalesce(sampled, 0) AS sampled, coalesce(valid, 0) AS valid,
         CASE WHEN coalesce(sampled, 0) > 0 THEN valid / sampled ELSE 0.0 END AS rate
  FROM runs LEFT JOIN probe_counts USING (run_id)
),
sizes AS (SELECT run_id, count(*) AS n FROM vl GROUP BY run_id),
keep AS (SELECT run_id, floor(CAST(n AS DOUBLE) * rate * CAST(1.5 AS DOUBLE)) AS k FROM sizes JOIN probe USING (run_id)),
truncated AS (
  SELECT vl.run_id, vl.pos, vl.appid, runs.list_date FROM vl JOIN keep USING (run_id) JOIN runs USING (run_id)
  WHERE vl.pos < keep.k
),
first_stored AS (SELECT appid, min(valid_from) AS first_from FROM catalog_history GROUP BY appid)
"""


def _list_steps() -> str:
    return _LIST_STEPS.format(valid_list=VALID_APP_LIST_SQL, valid_payloads=VALID_PAYLOADS_SQL)


# Reference SQL: per run, the first 100 valid entries and how many have a usable response that day.
PROBE_SUCCESS_RATE_SQL = _list_steps() + "SELECT run_id, sampled, valid, rate FROM probe"

# Reference SQL: per run, the first floor(n * rate * 1.5) valid entries.
TRUNCATE_BY_RATE_SQL = _list_steps() + "SELECT run_id, pos, appid FROM truncated"

# Reference SQL: truncated-list ids never stored before the run's date, with their first position.
NEW_APP_IDS_SQL = _list_steps() + """
SELECT t.run_id, t.appid, min(t.pos) AS first_pos FROM truncated t LEFT JOIN first_stored f USING (appid)
WHERE f.first_from IS NULL OR f.first_from >= t.list_date GROUP BY t.run_id, t.appid"""

# Reference SQL: truncated-list ids already stored before the run's date.
KNOWN_LISTED_IDS_SQL = _list_steps() + """
SELECT DISTINCT t.run_id, t.appid FROM truncated t JOIN first_stored f USING (appid)
WHERE f.first_from < t.list_date"""

# Reference SQL: an app's days on the list, split where a list day without it lies between.
APP_LISTING_PERIODS_SQL = """
WITH listed AS (SELECT DISTINCT list_date AS day, e.appid AS appid
                FROM (SELECT list_date, unnest(applist.apps) AS e FROM app_lists) WHERE e.appid <> 0),
days AS (SELECT DISTINCT day FROM listed),
firsts AS (SELECT appid, day FROM listed l WHERE NOT EXISTS (
  SELECT 1 FROM listed p WHERE p.appid = l.appid AND p.day = (SELECT max(d.day) FROM days d WHERE d.day < l.day))),
ends AS (SELECT f.appid, f.day AS listed_from, (
  SELECT min(d.day) FROM days d WHERE d.day > f.day
    AND NOT EXISTS (SELECT 1 FROM listed m WHERE m.appid = f.appid AND m.day = d.day)) AS delisted_on FROM firsts f)
SELECT appid, listed_from, (SELECT max(d.day) FROM days d WHERE delisted_on IS NULL OR d.day < delisted_on) AS last_listed,
       delisted_on FROM ends
"""
