"""Yes/no flags stored as loosely formatted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_is_yes(col: str | Column, also: tuple[str, ...] = ()) -> Column:
    """True when the flag, trimmed and upper-cased, is ``Y`` or one of ``also``.

    NULL is not yes: the result is false, never NULL.
    """
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.coalesce(c.isin("Y", *also), F.lit(False))
