"""Monitoring jobs over a folder of input tables: trends, lost apps, requests to repeat and blank fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludica.operators import trends as ops
from ludica.operators.payloads import clean_catalog
from ludica.plans.cleaning import VALID_PAYLOADS_SQL
from ludica.schemas import ATTRIBUTE_COLUMNS
from ludica.sources.tables import read_table


def catalog_trends(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's size, prices and reviews day by day."""
    return ops.catalog_trends(read_table(spark, root, "catalog_history"))


def requests_to_retry(spark: SparkSession, root: str) -> DataFrame:
    """Apps to request again, because nothing but passing failures came since their last answer."""
    return ops.requests_to_retry(read_table(spark, root, "app_payloads"))


def reconcile_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Apps listed, requested, usable and staged on each date, and the differences between the steps."""
    return ops.reconcile_loads(read_table(spark, root, "app_lists"), read_table(spark, root, "app_payloads"),
                               read_table(spark, root, "catalog_staging"))


def cleaned_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each field of a day's cleaned records is NULL or blank, before they are loaded."""
    return ops.blank_fields(clean_catalog(read_table(spark, root, "app_payloads")))


_ATTRS = ", ".join(ATTRIBUTE_COLUMNS)

# Reference SQL: every day joined with the versions valid on it.
CATALOG_TRENDS_SQL = f"""
WITH v AS (SELECT DISTINCT {_ATTRS}, valid_from, valid_to FROM catalog_history),
days AS (SELECT CAST(unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY)) AS DATE) AS day
         FROM catalog_history)
SELECT day, count(DISTINCT appid) AS apps,
       count(DISTINCT CASE WHEN price = 0 THEN appid END) AS free_apps,
       count(DISTINCT CASE WHEN discount > 0 THEN appid END) AS discounted_apps,
       avg(price) AS average_price, CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative
FROM days LEFT JOIN v ON v.valid_from <= day AND (v.valid_to IS NULL OR day < v.valid_to)
GROUP BY day
"""

# Reference SQL: passing failures that no later or simultaneous answer follows.
REQUESTS_TO_RETRY_SQL = """
WITH r AS (SELECT appid, fetched_at, coalesce(http_status IN (429, 500, 502, 503, 504), TRUE) AS failed FROM app_payloads)
SELECT f.appid, count(*) AS failures, min(f.fetched_at) AS failing_since
FROM r f
WHERE f.failed AND NOT EXISTS (
  SELECT 1 FROM r a WHERE a.appid = f.appid AND NOT a.failed AND a.fetched_at >= f.fetched_at)
GROUP BY f.appid
"""

# Reference SQL: the four sets of (date, app) side by side.
RECONCILE_DAILY_LOADS_SQL = f"""
WITH l AS (SELECT DISTINCT list_date AS d, e.appid AS a
           FROM (SELECT list_date, unnest(applist.apps) AS e FROM app_lists) WHERE e.appid <> 0),
r AS (SELECT DISTINCT load_date AS d, appid AS a FROM app_payloads),
u AS (SELECT DISTINCT load_date AS d, appid AS a FROM ({VALID_PAYLOADS_SQL})),
s AS (SELECT DISTINCT load_date AS d, appid AS a FROM catalog_staging),
days AS (SELECT list_date AS d FROM app_lists UNION SELECT d FROM r UNION SELECT d FROM s)
SELECT d AS load_date,
  (SELECT count(a) FROM l WHERE l.d = days.d) AS listed, (SELECT count(a) FROM r WHERE r.d = days.d) AS requested,
  (SELECT count(a) FROM u WHERE u.d = days.d) AS usable, (SELECT count(a) FROM s WHERE s.d = days.d) AS staged,
  (SELECT count(a) FROM (SELECT * FROM r EXCEPT SELECT * FROM l) x WHERE x.d = days.d) AS unlisted,
  (SELECT count(a) FROM (SELECT * FROM u EXCEPT SELECT * FROM s) x WHERE x.d = days.d) AS lost,
  (SELECT count(a) FROM (SELECT * FROM s EXCEPT SELECT * FROM u) x WHERE x.d = days.d) AS unsourced
FROM days
"""
