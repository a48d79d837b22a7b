"""Cleaning jobs over a folder of input tables: each reads ``app_payloads`` and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import payloads as ops
from ludica.session import new_work_dir
from ludica.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_payloads")


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """JSON kind, distinct key count and own appid of every landed response."""
    return ops.decode_payloads(_payloads(spark, root))


def valid_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Responses usable as a detail record."""
    return ops.valid_payloads(_payloads(spark, root)).select("fetch_id", "appid", "load_date", "run_id")


def raw_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Usable responses wrapped with requested id, name and run date."""
    return ops.raw_envelope(_payloads(spark, root))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalog record of every usable response."""
    return ops.clean_catalog(_payloads(spark, root))


def stage_changed_records(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned records that bring news about their app, so that unchanged ones need not be staged."""
    return ops.changed_records(_payloads(spark, root))


def fill_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.fill_labels(_payloads(spark, root))


def default_counters(spark: SparkSession, root: str) -> DataFrame:
    return ops.default_counters(_payloads(spark, root))


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_tags(_payloads(spark, root))


def parse_owner_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_owner_range(_payloads(spark, root))


def split_genres(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_genres(_payloads(spark, root))


def split_languages(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_languages(_payloads(spark, root))


def cents_to_dollars(spark: SparkSession, root: str) -> DataFrame:
    return ops.cents_to_dollars(_payloads(spark, root))


def parse_discount(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_discount(_payloads(spark, root))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests and apps per load date and outcome."""
    return ops.fetch_outcomes(_payloads(spark, root))


def quarantine_bad_payloads(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Strict cleaning: write failing field values to a quarantine table and the rest as cleaned records.

    Returns the quarantine table as written.
    """
    work_dir = work_dir or new_work_dir(spark, "quarantine")
    valid = ops.valid_payloads(_payloads(spark, root))
    quarantined, cleaned = ops.split_strict(valid)
    quarantined.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    cleaned.write.mode("overwrite").partitionBy("load_date").parquet(f"{work_dir}/cleaned")
    return spark.read.parquet(f"{work_dir}/quarantine").select(
        "fetch_id", "appid", "field", F.col("value").cast("string"))


# Reference SQL: status-200 bodies that are JSON objects with at least one key and an own
# appid other than the number 999999.
VALID_PAYLOADS_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(payload) THEN TRY_CAST(payload AS JSON) END AS j FROM app_payloads)
SELECT fetch_id, appid, load_date, run_id FROM p
WHERE http_status = 200 AND json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0
  AND NOT coalesce(json_type(j, '$.appid') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND TRY_CAST(json_extract(j, '$.appid') AS DOUBLE) = 999999, false)
"""

# Reference SQL: requests and distinct apps per load date and outcome.
FETCH_OUTCOMES_SQL = """
WITH p AS (
  SELECT load_date, appid, http_status,
         CASE WHEN http_status = 200 AND json_valid(payload) THEN TRY_CAST(payload AS JSON) END AS j
  FROM app_payloads
), o AS (
  SELECT load_date, appid,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status <> 200 THEN 'http_' || http_status
         WHEN json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.appid') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND TRY_CAST(json_extract(j, '$.appid') AS DOUBLE) = 999999, false) THEN 'not_found'
         WHEN json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0 THEN 'valid'
         ELSE 'bad_body' END AS outcome
  FROM p
)
SELECT load_date, outcome, count(*) AS requests, count(DISTINCT appid) AS apps FROM o GROUP BY ALL
"""
