"""Searched and simple CASE expressions, and the license-to-company decode."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.trips import LICENSE_COLUMN, LICENSE_COMPANIES, UNKNOWN_COMPANY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Searched CASE: the first true condition wins, else ``default``.

    A NULL condition counts as false, so a NULL input falls through to the
    default, as in SQL.
    """
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def decode(col: str | Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Simple CASE: look ``col`` up in ``mapping`` by exact equality.

    Comparison is case- and space-sensitive; NULL and unmapped values give
    ``default``. Built as a chain of equality tests, so no UDF and no join.
    Decoding twice is not idempotent: decoded names are not keys.
    """
    c = _col(col)
    return case_when([(c == F.lit(k), v) for k, v in mapping.items()], default)


def company(col: str | Column = LICENSE_COLUMN) -> Column:
    """Company name for a raw high-volume license code."""
    return decode(col, LICENSE_COMPANIES, UNKNOWN_COMPANY)


def company_sql(column: str = LICENSE_COLUMN) -> str:
    """:func:`company` as SQL text, for stored views."""
    cases = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in LICENSE_COMPANIES.items())
    return f"CASE {column} {cases} ELSE '{UNKNOWN_COMPANY}' END"
