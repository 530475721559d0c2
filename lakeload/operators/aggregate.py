"""Counting and ranking groups.

Counts are partial-then-final hash aggregates, so a hot key is combined on
the map side before the shuffle. Sorted and limited results are planned as
a take-ordered operator, never a global sort of all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the exact number of rows; reads no column of a file scan."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(
    df: DataFrame,
    *keys: str,
    name: str = "rows",
    ordered: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Rows per group of ``keys`` (NULL is its own group).

    ``ordered`` sorts by count descending, ties broken by the keys with NULLs
    last; ``limit`` keeps the first ``limit`` groups of that order.
    """
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    if ordered or limit is not None:
        out = out.orderBy(F.desc(name), *[F.asc_nulls_last(k) for k in keys])
    if limit is not None:
        out = out.limit(limit)
    return out


def license_counts(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Trips per raw license code, largest first; ``limit`` keeps the first codes."""
    return group_count(df, "hvfhs_license_num", ordered=True, limit=limit)
