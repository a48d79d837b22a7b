"""Table schemas and the column groups the operators share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 attributes whose change opens a new history version, in table order.
TRACKED_COLUMNS = [
    "name", "genre", "tags", "positive", "negative", "developer", "publisher",
    "score_rank", "owners", "min_owners", "max_owners", "average_forever",
    "average_2weeks", "median_forever", "median_2weeks", "ccu", "price",
    "initialprice", "discount", "languages",
]

# The 21 attributes of a catalog record: the key and the tracked columns.
ATTRIBUTE_COLUMNS = ["appid", *TRACKED_COLUMNS]

# The seven review, playtime and player counters.
COUNTER_COLUMNS = [
    "positive", "negative", "average_forever", "average_2weeks",
    "median_forever", "median_2weeks", "ccu",
]

ARRAY_COLUMNS = ["genre", "tags", "languages"]

_STR = T.StringType()
_LONG = T.LongType()
_DBL = T.DoubleType()
_ARR = T.ArrayType(T.StringType(), True)

_ATTRIBUTE_TYPES = {
    "appid": _LONG, "name": _STR, "genre": _ARR, "tags": _ARR,
    "positive": _LONG, "negative": _LONG, "developer": _STR, "publisher": _STR,
    "score_rank": _STR, "owners": _STR, "min_owners": _LONG, "max_owners": _LONG,
    "average_forever": _LONG, "average_2weeks": _LONG, "median_forever": _LONG,
    "median_2weeks": _LONG, "ccu": _LONG, "price": _DBL, "initialprice": _DBL,
    "discount": _DBL, "languages": _ARR,
}


def _fields(names):
    return [T.StructField(n, _ATTRIBUTE_TYPES[n], True) for n in names]


# Cleaned zone and staging table: 21 attributes and the logical run date.
STAGING_SCHEMA = T.StructType(_fields(ATTRIBUTE_COLUMNS) + [T.StructField("load_date", T.DateType(), True)])

# History table: 21 attributes and the version interval.
HISTORY_SCHEMA = T.StructType(_fields(ATTRIBUTE_COLUMNS) + [
    T.StructField("valid_from", T.DateType(), True),
    T.StructField("valid_to", T.DateType(), True),
    T.StructField("is_active", T.BooleanType(), True),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Raw zone record: requested id, name, untouched response text, run date.
RAW_SCHEMA = T.StructType([
    T.StructField("appid", _LONG, True),
    T.StructField("name", _STR, True),
    T.StructField("data", _STR, True),
    T.StructField("load_date", T.DateType(), True),
])
