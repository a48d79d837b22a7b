"""Change comparisons between two catalog records.

Two rules exist. The one written in the source merge statement compares with
plain inequality, so a NULL on either side never counts as a change, and arrays
compare as their items joined with commas. The null-safe rule treats NULL as
equal only to NULL, compares tags as sets, genre and languages in order, and
doubles exactly; it is the rule the type 2 history uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludica.schemas import ARRAY_COLUMNS, TRACKED_COLUMNS

Getter = Callable[[str], Column]


def prefixed(prefix: str) -> Getter:
    """Column getter for records whose columns carry a prefix (``h_name``...)."""
    return lambda c: F.col(f"{prefix}{c}")


def tag_set(c: Column) -> Column:
    """Tags in a canonical order so that equal sets compare equal."""
    return F.array_sort(F.array_distinct(c))


def comparable(get: Getter, column: str) -> Column:
    """A tracked column in the form the null-safe rule compares."""
    return tag_set(get(column)) if column == "tags" else get(column)


def changed_as_written(left: Getter, right: Getter, columns=TRACKED_COLUMNS) -> Column:
    """Some column differs by plain inequality; NULL on either side never differs."""
    terms = []
    for c in columns:
        a, b = left(c), right(c)
        if c in ARRAY_COLUMNS:
            a, b = F.array_join(a, ","), F.array_join(b, ",")
        terms.append(F.coalesce(a != b, F.lit(False)))
    return _any(terms)


def changed_null_safe(left: Getter, right: Getter, columns=TRACKED_COLUMNS) -> Column:
    """Some column differs when NULL equals only NULL (tags as sets)."""
    return _any([~comparable(left, c).eqNullSafe(comparable(right, c)) for c in columns])


def _any(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
