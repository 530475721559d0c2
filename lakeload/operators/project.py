"""Projections: picking, ordering, excluding and renaming columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_except(
    df: DataFrame, exclude: Sequence[str], leading: Sequence[Column] = ()
) -> DataFrame:
    """``SELECT leading..., * EXCEPT (exclude)``: all other columns in source order.

    Names in ``exclude`` match without regard to case; computed ``leading``
    columns come first.
    """
    drop = {c.lower() for c in exclude}
    rest = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in drop]
    return df.select(*leading, *rest)
