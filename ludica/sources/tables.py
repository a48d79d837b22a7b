"""Readers for the input tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "app_lists", "app_payloads", "catalog_staging", "catalog_history",
    "load_runs", "name_lookups", "stop_words",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read lazily so filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
