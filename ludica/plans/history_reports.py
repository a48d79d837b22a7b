"""History jobs over a folder of input tables (catalog_history, catalog_staging)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ludica.operators import history as ops, periods
from ludica.session import new_work_dir
from ludica.sources.tables import read_table

MERGE_DAY = dt.date(2025, 7, 20)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_history")


def _staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_staging")


def dedupe_staging(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_staging(_staging(spark, root))


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_catalog(_history(spark, root))


def catalog_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    return ops.catalog_as_of(_history(spark, root), day)


def match_staging(spark: SparkSession, root: str) -> DataFrame:
    """Which staged rows the source's merge would insert, compare or pass over."""
    return ops.match_staging(_history(spark, root), _staging(spark, root)).select(
        "appid", "load_date", "matched", "has_active")


def detect_changes(spark: SparkSession, root: str, day: dt.date = MERGE_DAY) -> DataFrame:
    return ops.detect_changes(_history(spark, root), _staging(spark, root), day)


def close_changed(spark: SparkSession, root: str, day: dt.date = MERGE_DAY) -> DataFrame:
    return ops.close_changed(_history(spark, root), _staging(spark, root), day)


def insert_new(spark: SparkSession, root: str, day: dt.date = MERGE_DAY) -> DataFrame:
    return ops.insert_new(_history(spark, root), _staging(spark, root), day)


def merge_close_only(spark: SparkSession, root: str, day: dt.date = MERGE_DAY) -> DataFrame:
    return ops.merge_close_only(_history(spark, root), _staging(spark, root), day)


def scd2_merge(spark: SparkSession, root: str, day: dt.date = MERGE_DAY) -> DataFrame:
    return ops.scd2_merge(_history(spark, root), _staging(spark, root), day)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.price_changes(_history(spark, root))


def review_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.review_changes(_history(spark, root))


def catalog_diff(spark: SparkSession, root: str, day1: dt.date = dt.date(2025, 6, 15),
                 day2: dt.date = dt.date(2025, 7, 15)) -> DataFrame:
    return ops.catalog_diff(_history(spark, root), day1, day2)


def sale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a game was on sale."""
    return periods.sale_periods(_history(spark, root))


def repair_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write the repaired history and the rows removed from it as two tables; return the repaired one."""
    work_dir = work_dir or new_work_dir(spark, "repair")
    repaired, removed = ops.repair_history(_history(spark, root))
    removed.write.parquet(f"{work_dir}/removed")
    repaired.write.parquet(f"{work_dir}/history")
    return spark.read.parquet(f"{work_dir}/history")


def history_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.history_integrity_report(_history(spark, root))


_ATTRS = ("appid, name, genre, tags, positive, negative, developer, publisher, score_rank, owners, "
          "min_owners, max_owners, average_forever, average_2weeks, median_forever, median_2weeks, ccu, "
          "price, initialprice, discount, languages")

# Reference SQL: distinct versions valid on 2025-07-01 (half-open intervals).
CATALOG_AS_OF_SQL = f"""
SELECT DISTINCT {_ATTRS}, valid_from, valid_to FROM catalog_history
WHERE valid_from <= DATE '2025-07-01' AND (valid_to IS NULL OR DATE '2025-07-01' < valid_to)
"""

# Reference SQL: staged rows of 2025-07-20 whose appid the history never had, opened that day.
INSERT_NEW_SQL = f"""
SELECT {_ATTRS}, DATE '2025-07-20' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_active
FROM catalog_staging s
WHERE s.load_date = DATE '2025-07-20'
  AND NOT EXISTS (SELECT 1 FROM catalog_history h WHERE h.appid = s.appid)
"""

# Reference SQL: consecutive distinct versions whose positive or negative count differs.
REVIEW_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT {_ATTRS}, valid_from, valid_to, is_active FROM catalog_history),
p AS (
  SELECT appid, valid_from, positive, negative,
         lag(positive) OVER w AS old_positive, lag(negative) OVER w AS old_negative,
         row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY appid ORDER BY valid_from, valid_to, name)
)
SELECT appid, valid_from AS changed_on, old_positive, positive AS new_positive,
       old_negative, negative AS new_negative
FROM p
WHERE n > 1 AND (positive IS DISTINCT FROM old_positive OR negative IS DISTINCT FROM old_negative)
"""

# Reference SQL: consecutive distinct versions whose price, list price or discount differs.
PRICE_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT {_ATTRS}, valid_from, valid_to, is_active FROM catalog_history),
p AS (
  SELECT appid, valid_from, price, initialprice, discount,
         lag(price) OVER w AS old_price, lag(initialprice) OVER w AS old_initialprice,
         lag(discount) OVER w AS old_discount, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY appid ORDER BY valid_from, valid_to, name)
)
SELECT appid, valid_from AS changed_on, old_price, price AS new_price, old_initialprice,
       initialprice AS new_initialprice, old_discount, discount AS new_discount
FROM p
WHERE n > 1 AND (price IS DISTINCT FROM old_price OR initialprice IS DISTINCT FROM old_initialprice
                 OR discount IS DISTINCT FROM old_discount)
"""

# The as-written change rule between a history row h and a staged row s: plain inequality,
# NULL never differing, arrays compared as comma-joined text.
_AS_WRITTEN_CHANGED = """(
  coalesce(h.name <> s.name, false)
  OR coalesce(array_to_string(h.genre, ',') <> array_to_string(s.genre, ','), false)
  OR coalesce(array_to_string(h.tags, ',') <> array_to_string(s.tags, ','), false)
  OR coalesce(h.positive <> s.positive, false) OR coalesce(h.negative <> s.negative, false)
  OR coalesce(h.developer <> s.developer, false) OR coalesce(h.publisher <> s.publisher, false)
  OR coalesce(h.score_rank <> s.score_rank, false) OR coalesce(h.owners <> s.owners, false)
  OR coalesce(h.min_owners <> s.min_owners, false) OR coalesce(h.max_owners <> s.max_owners, false)
  OR coalesce(h.average_forever <> s.average_forever, false)
  OR coalesce(h.average_2weeks <> s.average_2weeks, false)
  OR coalesce(h.median_forever <> s.median_forever, false)
  OR coalesce(h.median_2weeks <> s.median_2weeks, false) OR coalesce(h.ccu <> s.ccu, false)
  OR coalesce(h.price <> s.price, false) OR coalesce(h.initialprice <> s.initialprice, false)
  OR coalesce(h.discount <> s.discount, false)
  OR coalesce(array_to_string(h.languages, ',') <> array_to_string(s.languages, ','), false))"""

# Reference SQL: each (active version, staged row of 2025-07-20) pair with both change rules.
DETECT_CHANGES_SQL = f"""
SELECT h.appid, h.valid_from,
  {_AS_WRITTEN_CHANGED} AS changed_as_written,
  (h.name IS DISTINCT FROM s.name OR h.genre IS DISTINCT FROM s.genre
   OR list_sort(list_distinct(h.tags)) IS DISTINCT FROM list_sort(list_distinct(s.tags))
   OR h.positive IS DISTINCT FROM s.positive OR h.negative IS DISTINCT FROM s.negative
   OR h.developer IS DISTINCT FROM s.developer OR h.publisher IS DISTINCT FROM s.publisher
   OR h.score_rank IS DISTINCT FROM s.score_rank OR h.owners IS DISTINCT FROM s.owners
   OR h.min_owners IS DISTINCT FROM s.min_owners OR h.max_owners IS DISTINCT FROM s.max_owners
   OR h.average_forever IS DISTINCT FROM s.average_forever OR h.average_2weeks IS DISTINCT FROM s.average_2weeks
   OR h.median_forever IS DISTINCT FROM s.median_forever OR h.median_2weeks IS DISTINCT FROM s.median_2weeks
   OR h.ccu IS DISTINCT FROM s.ccu OR h.price IS DISTINCT FROM s.price
   OR h.initialprice IS DISTINCT FROM s.initialprice OR h.discount IS DISTINCT FROM s.discount
   OR h.languages IS DISTINCT FROM s.languages
  ) AS changed_null_safe
FROM catalog_history h JOIN catalog_staging s ON h.appid = s.appid
WHERE h.is_active AND s.load_date = DATE '2025-07-20'
"""

# Reference SQL: problems per app, counting overlaps by brute force over all row pairs of a key.
HISTORY_INTEGRITY_REPORT_SQL = f"""
WITH h AS (SELECT row_number() OVER () AS rid, * FROM catalog_history),
dup AS (
  SELECT appid, 'duplicate_row' AS problem, sum(n) AS rows FROM (
    SELECT appid, count(*) AS n FROM catalog_history
    GROUP BY {_ATTRS}, valid_from, valid_to, is_active HAVING count(*) > 1) GROUP BY appid
),
per_key AS (
  SELECT appid, count(*) AS n, count(*) FILTER (WHERE valid_to IS NULL) AS n_open,
         count(*) FILTER (WHERE valid_to <= valid_from) AS n_bad,
         count(*) FILTER (WHERE is_active IS DISTINCT FROM (valid_to IS NULL)) AS n_mismatch
  FROM catalog_history GROUP BY appid
),
ivals AS (SELECT rid, appid, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_end FROM h
          WHERE valid_to IS NULL OR valid_to > valid_from),
hits AS (
  SELECT a.appid, count(DISTINCT a.rid) AS rows FROM ivals a JOIN ivals b
    ON a.appid = b.appid AND a.rid <> b.rid AND a.valid_from < b.valid_end AND b.valid_from < a.valid_end
  GROUP BY a.appid
)
SELECT * FROM dup
UNION ALL SELECT appid, 'several_open', n_open FROM per_key WHERE n_open > 1
UNION ALL SELECT appid, 'no_open', n FROM per_key WHERE n_open = 0
UNION ALL SELECT appid, 'bad_interval', n_bad FROM per_key WHERE n_bad > 0
UNION ALL SELECT appid, 'flag_mismatch', n_mismatch FROM per_key WHERE n_mismatch > 0
UNION ALL SELECT appid, 'overlap', rows FROM hits
"""


def catalog_genre_overview(spark: SparkSession, root: str) -> DataFrame:
    """Apps, free apps, median price and positive review share per genre of the current catalog."""
    return ops.genre_overview(ops.current_catalog(_history(spark, root)))

# Reference SQL: per appid the active row with the latest valid_from.
CURRENT_CATALOG_SQL = f"""
SELECT DISTINCT ON (appid) {_ATTRS}, valid_from FROM catalog_history WHERE is_active
ORDER BY appid, valid_from DESC
"""

# Reference SQL: active rows some staged row of 2025-07-20 differs from (as written) are closed that day.
CLOSE_CHANGED_SQL = f"""
WITH flagged AS (
  SELECT h.*, EXISTS (
    SELECT 1 FROM catalog_staging s
    WHERE s.load_date = DATE '2025-07-20' AND s.appid = h.appid AND h.is_active AND {_AS_WRITTEN_CHANGED}
  ) AS closing
  FROM catalog_history h
)
SELECT {_ATTRS}, valid_from,
       CASE WHEN closing THEN DATE '2025-07-20' ELSE valid_to END AS valid_to,
       CASE WHEN closing THEN false ELSE is_active END AS is_active
FROM flagged
"""

_STATE_AT = """
  SELECT DISTINCT ON (appid) * FROM catalog_history
  WHERE valid_from <= DATE '{d}' AND (valid_to IS NULL OR DATE '{d}' < valid_to)
  ORDER BY appid, valid_from DESC"""

# Reference SQL: added, removed, changed or same between the catalog on 2025-06-15 and 2025-07-15.
CATALOG_DIFF_SQL = f"""
WITH a AS ({_STATE_AT.format(d="2025-06-15")}), b AS ({_STATE_AT.format(d="2025-07-15")})
SELECT coalesce(a.appid, b.appid) AS appid,
  CASE WHEN a.appid IS NULL THEN 'added' WHEN b.appid IS NULL THEN 'removed'
       WHEN a.name IS DISTINCT FROM b.name OR a.genre IS DISTINCT FROM b.genre
         OR list_sort(list_distinct(a.tags)) IS DISTINCT FROM list_sort(list_distinct(b.tags))
         OR a.positive IS DISTINCT FROM b.positive OR a.negative IS DISTINCT FROM b.negative
         OR a.developer IS DISTINCT FROM b.developer OR a.publisher IS DISTINCT FROM b.publisher
         OR a.score_rank IS DISTINCT FROM b.score_rank OR a.owners IS DISTINCT FROM b.owners
         OR a.min_owners IS DISTINCT FROM b.min_owners OR a.max_owners IS DISTINCT FROM b.max_owners
         OR a.average_forever IS DISTINCT FROM b.average_forever
         OR a.average_2weeks IS DISTINCT FROM b.average_2weeks
         OR a.median_forever IS DISTINCT FROM b.median_forever
         OR a.median_2weeks IS DISTINCT FROM b.median_2weeks OR a.ccu IS DISTINCT FROM b.ccu
         OR a.price IS DISTINCT FROM b.price OR a.initialprice IS DISTINCT FROM b.initialprice
         OR a.discount IS DISTINCT FROM b.discount OR a.languages IS DISTINCT FROM b.languages
       THEN 'changed' ELSE 'same' END AS status
FROM a FULL OUTER JOIN b ON a.appid = b.appid
"""

_TRACKED_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "name", "genre", "tags", "positive", "negative", "developer", "publisher", "score_rank", "owners",
    "min_owners", "max_owners", "average_forever", "average_2weeks", "median_forever", "median_2weeks",
    "ccu", "price", "initialprice", "discount", "languages"))

# Reference SQL: per (appid, load_date) the greatest staged row by the tracked columns, NULL lowest.
DEDUPE_STAGING_SQL = f"""
SELECT DISTINCT ON (appid, load_date) {_ATTRS}, load_date FROM catalog_staging
ORDER BY appid, load_date, {_TRACKED_DESC}
"""

# Reference SQL: the as-written merge of 2025-07-20, empty when two staged rows close one active row.
MERGE_CLOSE_ONLY_SQL = f"""
WITH closed AS ({CLOSE_CHANGED_SQL}),
inserted AS ({INSERT_NEW_SQL}),
active AS (SELECT DISTINCT * FROM catalog_history WHERE is_active),
closers AS (
  SELECT h.appid, h.valid_from, h.name, h.price, count(*) AS n
  FROM active h JOIN catalog_staging s ON s.appid = h.appid AND s.load_date = DATE '2025-07-20'
  WHERE {_AS_WRITTEN_CHANGED}
  GROUP BY h.*
)
SELECT * FROM (SELECT * FROM closed UNION ALL SELECT * FROM inserted)
WHERE NOT EXISTS (SELECT 1 FROM closers WHERE n >= 2)
"""

# Reference SQL: days on sale, one by one up to the last known date, put together again. An open sale lasts past it.
SALE_PERIODS_SQL = """
WITH last AS (SELECT greatest(max(valid_from), max(valid_to)) + 1 AS far FROM catalog_history),
v AS (SELECT appid, valid_from, coalesce(valid_to, far + 1) AS ends, price, discount
      FROM catalog_history, last WHERE discount > 0 AND (valid_to IS NULL OR valid_from < valid_to)),
days AS (SELECT appid, CAST(unnest(generate_series(valid_from, ends - 1, INTERVAL 1 DAY)) AS DATE) AS day, price, discount FROM v),
daily AS (SELECT appid, day, min(price) AS price, max(discount) AS discount FROM days GROUP BY appid, day),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY appid ORDER BY day) AS INTEGER) AS run FROM daily)
SELECT appid, min(day) AS sale_start, CASE WHEN max(day) < any_value(far) THEN max(day) + 1 END AS sale_end,
       min(price) AS lowest_price, max(discount) AS highest_discount
FROM runs, last GROUP BY appid, run
"""

# Reference SQL: the first version of each start by the same order, cut where the next one starts.
REPAIR_HISTORY_SQL = f"""
WITH kept AS (
  SELECT DISTINCT ON (appid, valid_from) {_ATTRS}, valid_from, valid_to FROM catalog_history
  WHERE valid_to IS NULL OR valid_to > valid_from
  ORDER BY appid, valid_from, valid_to DESC NULLS FIRST, {_TRACKED_DESC}),
cut AS (SELECT *, lead(valid_from) OVER (PARTITION BY appid ORDER BY valid_from) AS successor FROM kept)
SELECT {_ATTRS}, valid_from, least(valid_to, successor) AS valid_to, least(valid_to, successor) IS NULL AS is_active FROM cut
"""
