"""Type 2 history of the catalog: staging de-duplication, merges and history reports.

Shuffle layout. Every operator keys its shuffles on ``appid`` or on
``(appid, valid_from)``. Per-key windows only ever see one row per version or
per staged day of a key, so a key's window is bounded by the number of days,
not by how many raw rows a hot app has: repeated staged rows and repeated
history rows are collapsed first with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.compare import changed_as_written, changed_null_safe, prefixed
from ludica.schemas import ATTRIBUTE_COLUMNS, HISTORY_COLUMNS, STAGING_COLUMNS, TRACKED_COLUMNS
from ludica.session import checkpoint_root, written_once

DateLike = dt.date | str


def _date(d: DateLike) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def history_rows(history: DataFrame) -> DataFrame:
    """The history with exact repeated rows counted once."""
    return history.select(*HISTORY_COLUMNS).distinct()


def staged_day(staging: DataFrame, day: DateLike) -> DataFrame:
    return staging.filter(F.col("load_date") == _date(day)).select(*STAGING_COLUMNS)


def dedupe_staging(staging: DataFrame) -> DataFrame:
    """One staged row per (appid, load_date): the greatest by the tracked columns in table order.

    Struct ordering compares field by field with NULL lowest, strings by code
    point and arrays element-wise then by length. The aggregate is partial, so
    a hot app's many rows are reduced before the shuffle.
    """
    best = (staging.groupBy("appid", "load_date")
            .agg(F.max(F.struct(*[F.col(c) for c in TRACKED_COLUMNS])).alias("best")))
    return best.select("appid", *[F.col(f"best.{c}").alias(c) for c in TRACKED_COLUMNS], "load_date")


def current_catalog(history: DataFrame) -> DataFrame:
    """One active row per appid: among its active rows the one with the latest valid_from."""
    rest = [c for c in HISTORY_COLUMNS if c not in ("appid", "valid_from", "valid_to", "is_active")]
    best = (history.filter(F.col("is_active"))
            .groupBy("appid")
            .agg(F.max(F.struct("valid_from", *rest)).alias("best")))
    return best.select("appid", *[F.col(f"best.{c}").alias(c) for c in TRACKED_COLUMNS],
                       F.col("best.valid_from").alias("valid_from"))


def catalog_as_of(history: DataFrame, day: DateLike) -> DataFrame:
    """Every version valid on ``day`` (half-open intervals; is_active plays no part)."""
    d = _date(day)
    valid = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    return history.filter(valid).select(*ATTRIBUTE_COLUMNS, "valid_from", "valid_to").distinct()


def _active_with_staged(history: DataFrame, staged: DataFrame) -> DataFrame:
    h = history.filter(F.col("is_active")).select(*[F.col(c).alias(f"h_{c}") for c in HISTORY_COLUMNS])
    s = staged.select(*[F.col(c).alias(f"s_{c}") for c in STAGING_COLUMNS])
    return h.join(s, F.col("h_appid") == F.col("s_appid"), "inner")


def match_staging(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Staged rows with ``matched`` and ``has_active``: whether the history holds any, or an active, version of the key.

    This is the key match of the source merge statement: it inserts unmatched
    rows, compares those with an active version and passes over the others.
    """
    keys = history.groupBy("appid").agg(F.coalesce(F.bool_or("is_active"), F.lit(False)).alias("active"))
    return (staging.join(keys, "appid", "left")
            .select(*STAGING_COLUMNS, F.col("active").isNotNull().alias("matched"),
                    F.coalesce("active", F.lit(False)).alias("has_active")))


def detect_changes(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """Each (active version, staged row of ``day``) pair, flagged by both change rules."""
    pairs = _active_with_staged(history, staged_day(staging, day))
    h, s = prefixed("h_"), prefixed("s_")
    return pairs.select(
        F.col("h_appid").alias("appid"), F.col("h_valid_from").alias("valid_from"),
        changed_as_written(h, s).alias("changed_as_written"),
        changed_null_safe(h, s).alias("changed_null_safe"),
    )


def closing_rows(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """Each distinct active version the as-written rule finds changed on ``day``, and by how many staged rows."""
    pairs = _active_with_staged(history_rows(history), staged_day(staging, day))
    closing = pairs.filter(changed_as_written(prefixed("h_"), prefixed("s_")))
    return (closing.groupBy(*[F.col(f"h_{c}").alias(c) for c in HISTORY_COLUMNS])
            .agg(F.count(F.lit(1)).alias("closed_by")))


def _version(columns: DataFrame | None = None) -> Column:
    """All columns of a history row but its key, as one value to compare."""
    return F.struct(*[(F.col(c) if columns is None else columns[c]).alias(c)
                      for c in HISTORY_COLUMNS if c != "appid"])


def _close(history: DataFrame, closing: DataFrame, day: DateLike) -> DataFrame:
    hist = history.select(*HISTORY_COLUMNS)
    marks = closing.select(F.col("appid").alias("c_appid"), _version().alias("c_version"))
    same = (hist["appid"] == F.col("c_appid")) & _version(hist).eqNullSafe(F.col("c_version"))
    closes = F.col("c_appid").isNotNull()
    new = {"valid_to": F.when(closes, _date(day)).otherwise(F.col("valid_to")),
           "is_active": F.when(closes, F.lit(False)).otherwise(F.col("is_active"))}
    return hist.join(marks, same, "left").select(*[new.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])


def close_changed(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """The history with each active row the as-written rule finds changed closed on ``day``.

    Repeated history rows stay repeated.
    """
    return _close(history, closing_rows(history, staging, day), day)


def insert_new(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """A first open version for each staged row of ``day`` whose appid the history never had."""
    known = history.select("appid")
    fresh = staged_day(staging, day).join(known, "appid", "left_anti")
    return _open_versions(fresh, _date(day))


def _open_versions(rows: DataFrame, start: Column) -> DataFrame:
    return rows.select(*ATTRIBUTE_COLUMNS, start.alias("valid_from"),
                       F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_active"))


def close_only_violations(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """Active rows that two or more staged rows of ``day`` would close (the merge must fail)."""
    return closing_rows(history, staging, day).filter(F.col("closed_by") >= 2)


def merge_close_only(history: DataFrame, staging: DataFrame, day: DateLike) -> DataFrame:
    """The source's merge statement as written: close changed rows, insert unseen keys, no successors.

    All matching is against the history before the merge. When two staged rows
    would close the same active row the merge is invalid; the result is then
    empty (the guard is a scalar subquery, so nothing reaches the driver).
    The closing rows are worked out once, for the merge and for the guard.
    """
    checkpoint_root(history.sparkSession)
    closing = closing_rows(history, staging, day).checkpoint()
    merged = _close(history, closing, day).unionByName(insert_new(history, staging, day))
    violations = closing.filter(F.col("closed_by") >= 2).select(F.count(F.lit(1)))
    return merged.filter(violations.scalar() == 0)


def merge_history(history: DataFrame, staging: DataFrame, history_is_distinct: bool = False) -> DataFrame:
    """Merge every staged day into the history as a true type 2 history, in one pass.

    The result equals merging the staged days one by one in date order. For
    each appid, with L its latest version before the merge:

    * staged days before L starts, or before L's closing day, are ignored;
    * if L is open, the staged days are compared with L and with each other
      in date order; each change (null-safe, tags as sets) closes the running
      version and opens a successor. A staged day equal to L's start replaces
      L's attributes in place;
    * if the key is new, or L is closed and the key has no open version, the
      first kept day opens a version; a key whose only open version is older
      than a closed L is left as it is.

    Staged rows are first reduced to one per (appid, day) by
    :func:`dedupe_staging`; repeated history rows count once (pass
    ``history_is_distinct`` for a history this function wrote, to skip that
    shuffle). Of a key's versions just L itself is replaced, even where others
    share its start.
    """
    hist = history if history_is_distinct else history_rows(history)
    return _merged(hist, staging).select(*HISTORY_COLUMNS)


def merge_changes(history: DataFrame, staging: DataFrame) -> DataFrame:
    """What :func:`merge_history` changes: the whole new history of each app that gets or loses a row.

    Apps whose staged rows bring nothing new are left out, so what a day writes
    grows with the apps that changed. ``history`` must be free of exact repeats.
    """
    staged_apps = staging.select(F.col("appid").alias("staged_app")).distinct()
    own = history.join(staged_apps, F.col("appid").eqNullSafe(F.col("staged_app")), "left_semi")
    changes = F.max("altered").over(Window.partitionBy("appid"))
    return _merged(own, staging).withColumn("changes", changes).filter("changes").select(*HISTORY_COLUMNS)


def _merged(hist: DataFrame, staging: DataFrame) -> DataFrame:
    """The merged history, each row with ``altered``: whether ``hist`` lacks it as it is.

    Stored versions and staged days of an app meet in one shuffle; all steps
    then are windows over the same partitions, so no row is joined or computed
    twice.
    """
    staged = dedupe_staging(staging.select(*STAGING_COLUMNS))
    rows = (hist.select(*HISTORY_COLUMNS, F.lit(False).alias("staged"))
            .unionByName(_open_versions(staged, F.col("load_date")).withColumn("staged", F.lit(True))))
    start, is_staged, is_open = F.col("valid_from"), F.col("staged"), F.col("valid_to").isNull()

    # The latest version L comes first: of those with the greatest valid_from an open one. A NULL key has none.
    rest = [c for c in HISTORY_COLUMNS if c not in ("appid", "valid_from")]
    newest_first = Window.partitionBy("appid").orderBy("staged", start.desc(), is_open.desc(), *[F.desc(c) for c in rest])
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_version = ~is_staged & F.col("appid").isNotNull()
    rows = (rows.withColumn("place", F.row_number().over(newest_first))
            .withColumn("l", F.first(F.when(is_version, F.struct("valid_from", "valid_to", "is_active"))).over(so_far))
            .withColumn("l_has_open", F.max(is_version & is_open).over(so_far)))
    # A closed latest version admits a new one only when the key has no open version at all.
    follows = (F.col("l.valid_from").isNull()
               | ((F.col("l.valid_from") <= start)
                  & (F.col("l.valid_to").isNull() | ((F.col("l.valid_to") <= start) & ~F.col("l_has_open")))))
    # An open L and the staged days that follow it are compared in date order; all other versions stay.
    rows = (rows.filter(~is_staged | follows)
            .withColumn("compared", is_staged | (is_version & is_open & (F.col("place") == 1))))

    by_day = Window.partitionBy("appid", "compared").orderBy("valid_from", "staged")
    record = F.when(F.col("compared"), F.struct("valid_from", "staged", *TRACKED_COLUMNS))
    rows = (rows.withColumn("before", F.lag(record).over(by_day))
            .withColumn("after", F.lead(F.struct("valid_from")).over(by_day)))
    # A staged day that does not start after L takes its place.
    replaces_l = ~F.col("before.staged") & ~F.coalesce(F.col("before.valid_from") < start, F.lit(False))
    replaced = ~is_staged & F.col("after").isNotNull() & ~F.coalesce(start < F.col("after.valid_from"), F.lit(False))
    starts = F.col("before").isNull() | replaces_l | changed_null_safe(F.col, prefixed("before."))
    rows = rows.filter(~F.col("compared") | F.when(is_staged, starts).otherwise(~replaced))

    # A version that stays the open latest row keeps its stored is_active flag,
    # whether it is left unchanged or its attributes are replaced in place.
    in_place = F.coalesce(is_staged & F.col("l.valid_to").isNull() & (F.col("l.valid_from") == start), F.lit(False))
    flag = F.when(~is_staged, F.col("is_active")).when(in_place, F.col("l.is_active"))
    untouched = ~F.col("compared") | (~is_staged & F.col("after").isNull())
    rows = rows.withColumn("next", F.when(F.col("compared"), F.lead("valid_from").over(by_day)))
    active = (F.when(untouched, F.col("is_active")).when(F.col("next").isNotNull(), F.lit(False))
              .otherwise(F.coalesce(flag, F.lit(True))))
    equal = ~is_staged | (in_place & F.struct(*TRACKED_COLUMNS).eqNullSafe(
        F.struct(*[F.col(f"before.{c}").alias(c) for c in TRACKED_COLUMNS])))
    altered = ~(untouched | (equal & F.col("next").isNull() & active.eqNullSafe(flag)))
    return rows.select(*ATTRIBUTE_COLUMNS, "valid_from", F.coalesce("next", "valid_to").alias("valid_to"),
                       active.alias("is_active"), altered.alias("altered"))


def scd2_merge(history: DataFrame, staging: DataFrame, day: DateLike, history_is_distinct: bool = False) -> DataFrame:
    """Merge the staged rows of one day into the history (type 2)."""
    return merge_history(history, staged_day(staging, day), history_is_distinct)


def _version_pairs(history: DataFrame, columns: list[str]) -> DataFrame:
    hist = history_rows(history)
    w = Window.partitionBy("appid").orderBy("valid_from", F.asc_nulls_last("valid_to"), *TRACKED_COLUMNS)
    out = hist.select("appid", "valid_from", *columns,
                      *[F.lag(c).over(w).alias(f"old_{c}") for c in columns],
                      F.row_number().over(w).alias("_n"))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return out.filter((F.col("_n") > 1) & differs)


def price_changes(history: DataFrame) -> DataFrame:
    """Old and new price, list price and discount between consecutive versions of each app."""
    cols = ["price", "initialprice", "discount"]
    pairs = _version_pairs(history, cols)
    return pairs.select("appid", F.col("valid_from").alias("changed_on"),
                        *[x for c in cols for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))])


def review_changes(history: DataFrame) -> DataFrame:
    """Old and new positive and negative review counts between consecutive versions."""
    cols = ["positive", "negative"]
    pairs = _version_pairs(history, cols)
    return pairs.select("appid", F.col("valid_from").alias("changed_on"),
                        *[x for c in cols for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))])


def _state_on(history: DataFrame, day: DateLike, prefix: str) -> DataFrame:
    rows = catalog_as_of(history, day)
    best = rows.groupBy("appid").agg(F.max(F.struct("valid_from", *TRACKED_COLUMNS)).alias("s"))
    return best.select("appid", *[F.col(f"s.{c}").alias(f"{prefix}{c}") for c in TRACKED_COLUMNS],
                       F.lit(True).alias(f"{prefix}present"))


def catalog_diff(history: DataFrame, day1: DateLike, day2: DateLike) -> DataFrame:
    """Per app: added, removed, changed or same between the catalog on two dates."""
    a = _state_on(history, day1, "a_")
    b = _state_on(history, day2, "b_")
    both = a.join(b, "appid", "full_outer")
    changed = changed_null_safe(prefixed("a_"), prefixed("b_"))
    status = (F.when(F.col("a_present").isNull(), F.lit("added"))
              .when(F.col("b_present").isNull(), F.lit("removed"))
              .when(changed, F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.select("appid", status.alias("status"))


def history_integrity_report(history: DataFrame) -> DataFrame:
    """One row per app and problem: duplicate_row, several_open, no_open, overlap, bad_interval, flag_mismatch."""
    hist = history.select(*HISTORY_COLUMNS)

    dups = (hist.groupBy(*HISTORY_COLUMNS).count().filter(F.col("count") > 1)
            .groupBy("appid").agg(F.sum("count").alias("rows"))
            .select("appid", F.lit("duplicate_row").alias("problem"), "rows"))

    is_open = F.col("valid_to").isNull()
    bad = F.col("valid_to") <= F.col("valid_from")
    mismatch = ~F.col("is_active").eqNullSafe(is_open)
    per_key = hist.groupBy("appid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_open).alias("n_open"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("n_bad"),
        F.count_if(mismatch).alias("n_mismatch"),
    )
    counted = per_key.select("appid", F.array(
        F.when(F.col("n_open") > 1, F.struct(F.lit("several_open").alias("problem"), F.col("n_open").alias("rows"))),
        F.when(F.col("n_open") == 0, F.struct(F.lit("no_open").alias("problem"), F.col("n").alias("rows"))),
        F.when(F.col("n_bad") > 0, F.struct(F.lit("bad_interval").alias("problem"), F.col("n_bad").alias("rows"))),
        F.when(F.col("n_mismatch") > 0,
               F.struct(F.lit("flag_mismatch").alias("problem"), F.col("n_mismatch").alias("rows"))),
    ).alias("p")).select("appid", F.explode(F.filter("p", lambda x: x.isNotNull())).alias("p"))
    counted = counted.select("appid", "p.problem", "p.rows")

    # Overlap among non-empty intervals [valid_from, valid_to), NULL valid_to unbounded.
    far = F.lit(dt.date(9999, 12, 31))
    ivals = hist.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    ivals = ivals.select("appid", "valid_from", F.coalesce("valid_to", far).alias("end"))
    w = Window.partitionBy("appid").orderBy("valid_from", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("valid_from").over(w)
    flagged = ivals.select("appid", (F.coalesce(prev_end > F.col("valid_from"), F.lit(False))
                                     | F.coalesce(next_start < F.col("end"), F.lit(False))).alias("hit"))
    overlap = (flagged.groupBy("appid").agg(F.count_if("hit").alias("rows")).filter(F.col("rows") > 0)
               .select("appid", F.lit("overlap").alias("problem"), "rows"))

    return dups.unionByName(counted).unionByName(overlap)


def repair_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the repaired history, the rows removed from it): each app's versions follow one another without overlaps.

    * Versions that hold on no day are removed.
    * Of several with the same start one stays: an open one before a closed one,
      then the one that ends last, then the greatest by the tracked columns.
    * A version that outlasts the start of the next one ends there.
    * ``is_active`` marks exactly the versions without an end.

    Gaps stay, and no closed version is opened again. Surplus exact repeats are
    among the removed rows, as often as they were surplus. Repeats are reduced
    before any per-app window, which then holds one row per start.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in ("appid", "valid_from")]
    order = ["valid_to", *TRACKED_COLUMNS, "is_active"]
    lasting = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    best = lasting.groupBy("appid", "valid_from").agg(
        F.max(F.struct(F.col("valid_to").isNull().alias("open"), *order)).alias("best"))
    kept = written_once(best.select("appid", "valid_from", *[F.col(f"best.{c}").alias(c) for c in rest])
                        .select(*HISTORY_COLUMNS), "kept-versions")
    successor = F.lead("valid_from").over(Window.partitionBy("appid").orderBy("valid_from"))
    # The least of both, a missing one left out.
    repaired = kept.withColumn("valid_to", F.least("valid_to", successor)).withColumn("is_active", F.col("valid_to").isNull())
    return repaired, history.select(*HISTORY_COLUMNS).exceptAll(kept)


def genre_overview(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre of the current catalog: apps, free apps, approximate median price and review share.

    Genres are the stored genre items, trimmed, empty items skipped; an app
    counts once per distinct genre. The median is a bounded-memory sketch
    (``percentile_approx``), so a genre holding most of the catalog never has
    its prices gathered in one task; counts and sums are exact partial
    aggregates.
    """
    genres = F.array_distinct(F.filter(F.transform("genre", lambda g: F.trim(g)), lambda g: g != ""))
    rows = current.select("appid", "price", "positive", "negative", F.explode(genres).alias("genre_name"))
    # NULL where either count is, so both sums cover the same apps.
    reviews = F.col("positive") + F.col("negative")
    return rows.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_if(F.col("price") == 0.0).alias("free_apps"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        F.try_divide(F.sum(F.when(reviews.isNotNull(), F.col("positive"))), F.sum(reviews)).alias("positive_share"),
    ).withColumnRenamed("genre_name", "genre")
