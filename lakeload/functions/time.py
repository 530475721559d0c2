"""Calendar keys of zoneless timestamps.

Trip times are TIMESTAMP_NTZ. Every key here is taken from the wall-clock value
as written, never through the session time zone: ``year``/``month``/``hour`` of
an NTZ value are zone-free, and month keys format a DATE, not a timestamp.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_year_month(
    df: DataFrame, col: str | Column, year: str = "year", month: str = "month"
) -> DataFrame:
    """Add calendar ``year`` and ``month`` (1-12) of ``col``; NULL gives NULL."""
    c = _col(col)
    return df.withColumn(year, F.year(c)).withColumn(month, F.month(c))


def month_key(col: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` key of a timestamp or date, NULL for NULL."""
    return F.date_format(_col(col).cast("date"), "yyyy-MM")


def truncate_timestamp(col: str | Column, digits: int = 3) -> Column:
    """Truncate a timestamp to ``digits`` fractional-second digits (floor).

    Works on TIMESTAMP_NTZ without a detour through the session zone, and
    floors values before 1970 as well as after.
    """
    if digits >= 6:
        return _col(col)
    # A decimal unit keeps the remainder exact (0.001 has no binary form).
    unit = Decimal(1).scaleb(-digits)
    c = _col(col)
    return c - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), c) % F.lit(unit)
    )


_MONTH_IN_NAME = r"(\d{4}-\d{2})"


def file_month(col: str | Column) -> Column:
    """The ``yyyy-MM`` embedded in a monthly file name, NULL when absent."""
    extracted = F.regexp_extract(_col(col), _MONTH_IN_NAME, 1)
    return F.when(extracted == "", F.lit(None).cast("string")).otherwise(extracted)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    Computed from the day-time interval of the two wall-clock values, with
    fractions, so a daylight-saving change in the session zone cannot shift it.
    """
    i = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), i).cast("double") * 86400
        + F.extract(F.lit("HOUR"), i).cast("double") * 3600
        + F.extract(F.lit("MINUTE"), i).cast("double") * 60
        + F.extract(F.lit("SECOND"), i).cast("double")
    )
