"""Type promotion across files and by-name conversion to a target schema.

Promotion rules for a column seen with different types in different files:

* equal types stay;
* integers take the wider integer type;
* any other mix of integers and floating types gives DOUBLE (FLOAT with FLOAT
  stays FLOAT);
* a scalar with STRING gives STRING (integers as their decimal text);
* anything else raises, naming the column and the files involved.

Names match without regard to case. Column order follows the files in path
order: a column first seen in a later file is placed right after the column
it follows there, so a column that early files lack keeps its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.time import truncate_timestamp

_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATS = (T.FloatType, T.DoubleType)
_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaConflict(ValueError):
    """Files disagree on a column's type in a way no promotion resolves."""


def _is_scalar(t: T.DataType) -> bool:
    return isinstance(
        t,
        _INTEGERS
        + _FLOATS
        + (T.StringType, T.BooleanType, T.DecimalType, T.DateType, T.TimestampType,
           T.TimestampNTZType),
    )


def promote(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The common type of ``a`` and ``b``, or None when there is none."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGERS) and isinstance(b, _INTEGERS):
        return a if _WIDTH[type(a)] >= _WIDTH[type(b)] else b
    if isinstance(a, _INTEGERS + _FLOATS) and isinstance(b, _INTEGERS + _FLOATS):
        return T.DoubleType()
    if isinstance(a, T.StringType) and _is_scalar(b):
        return a
    if isinstance(b, T.StringType) and _is_scalar(a):
        return b
    return None


def unify_schemas(schemas: Sequence[tuple[str, T.StructType]]) -> T.StructType:
    """Union of all columns by case-insensitive name with promoted types.

    ``schemas`` pairs a label (a file name or list of files, for messages)
    with its schema; pass them in path order. Every unified column is nullable.
    """
    order: list[str] = []
    names: dict[str, str] = {}
    types: dict[str, T.DataType] = {}
    seen_in: dict[str, list[tuple[str, T.DataType]]] = {}
    for label, schema in schemas:
        previous: str | None = None
        for field in schema.fields:
            key = field.name.lower()
            seen_in.setdefault(key, []).append((label, field.dataType))
            if key not in names:
                names[key] = field.name
                types[key] = field.dataType
                at = order.index(previous) + 1 if previous is not None else len(order)
                if previous is None and order:
                    at = 0
                order.insert(at, key)
                previous = key
                continue
            previous = key
            common = promote(types[key], field.dataType)
            if common is None:
                detail = "; ".join(f"{lab}: {t.simpleString()}" for lab, t in seen_in[key])
                raise SchemaConflict(
                    f"column {names[key]!r} has types that cannot be unified ({detail})"
                )
            types[key] = common
    return T.StructType([T.StructField(names[k], types[k], True) for k in order])


def conform(
    df: DataFrame,
    target: T.StructType,
    timestamp_digits: int | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Select ``target``'s columns from ``df`` by case-insensitive name.

    Each column is cast to its target type (ANSI casts, so an out-of-range
    narrowing fails the job rather than wrapping); columns missing from
    ``df`` become typed NULLs, columns not in ``target`` are dropped.
    Timestamps are truncated to ``timestamp_digits`` fractional digits when
    given. ``extra`` columns are appended after the target's.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    cols: list[Column] = []
    for field in target.fields:
        src = have.get(field.name.lower())
        if src is None:
            c = F.lit(None).cast(field.dataType)
        else:
            c = F.col(f"`{src.name}`")
            if src.dataType != field.dataType:
                c = c.cast(field.dataType)
            if timestamp_digits is not None and isinstance(
                field.dataType, (T.TimestampType, T.TimestampNTZType)
            ):
                c = truncate_timestamp(c, timestamp_digits)
        cols.append(c.alias(field.name))
    return df.select(*cols, *extra)


def union_by_name(frames: Sequence[DataFrame], labels: Sequence[str] | None = None) -> DataFrame:
    """Union DataFrames by column name with the promotion rules above."""
    labels = list(labels) if labels is not None else [f"input {i}" for i in range(len(frames))]
    target = unify_schemas(list(zip(labels, (f.schema for f in frames))))
    out = None
    for frame in frames:
        part = conform(frame, target)
        out = part if out is None else out.unionByName(part)
    return out


def type_name(t: T.DataType) -> str:
    """Spark SQL type name, e.g. ``string``, ``bigint``, ``timestamp_ntz``."""
    return t.simpleString()
