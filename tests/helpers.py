"""Builders for small catalog tables used by the tests."""

import datetime as dt

from ludica.schemas import HISTORY_SCHEMA, STAGING_SCHEMA

DEFAULTS = {
    "name": "App", "genre": ["Action"], "tags": ["fps"], "positive": 1, "negative": 0,
    "developer": "Dev", "publisher": "Pub", "score_rank": "N/A", "owners": "0 .. 20,000",
    "min_owners": 0, "max_owners": 20000, "average_forever": 0, "average_2weeks": 0,
    "median_forever": 0, "median_2weeks": 0, "ccu": 0, "price": 9.99, "initialprice": 9.99,
    "discount": 0.0, "languages": ["English"],
}


def day(n: int) -> dt.date:
    return dt.date(2025, 7, n)


def staging_rows(spark, rows):
    full = [{**DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in STAGING_SCHEMA.fields) for r in full], STAGING_SCHEMA)


def history_rows(spark, rows):
    full = [{**DEFAULTS, "valid_to": None, "is_active": True, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in HISTORY_SCHEMA.fields) for r in full], HISTORY_SCHEMA)


def empty_history(spark):
    return spark.createDataFrame([], HISTORY_SCHEMA)
