"""Scanning sets of Parquet files whose schemas may disagree.

A file set is listed once, its footers are read on executors, and the files
are grouped by footer schema. Each group becomes one Parquet scan with its own
physical schema; groups are converted by name to a common schema and unioned.
The plan therefore grows with the number of distinct schemas, not files, and
every branch keeps column pruning and filter pushdown.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.sources import fs
from lakeload.sources.footers import read_footers
from lakeload.sources.schema import conform, unify_schemas


class NoFilesMatched(FileNotFoundError):
    """A scan pattern named no existing file."""


@dataclass
class SchemaGroup:
    schema: T.StructType
    files: list[str]


@dataclass
class FileSet:
    """Files matched by a pattern, grouped by physical schema."""

    pattern: str
    files: list[fs.FileInfo]
    groups: list[SchemaGroup] = field(default_factory=list)
    unreadable: dict[str, str] = field(default_factory=dict)  # path -> error
    row_counts: dict[str, int] = field(default_factory=dict)  # path -> rows from footer

    @property
    def paths(self) -> list[str]:
        return [f.path for f in self.files]


def list_files(spark: SparkSession, pattern: str, must_match: bool = True) -> list[fs.FileInfo]:
    """Files matching ``pattern``; numeric ranges ``{a..b}`` are expanded."""
    files = fs.glob(spark, fs.expand_ranges(pattern))
    if must_match and not files:
        raise NoFilesMatched(f"no file matches {pattern}")
    return files


def file_set(spark: SparkSession, pattern: str | list[str], must_match: bool = True) -> FileSet:
    """List a pattern (or explicit paths) and group the files by footer schema.

    Footers are read by a Spark job; Spark's own schema is then inferred from
    one file per fingerprint, since Arrow and Spark may name types differently.
    """
    if isinstance(pattern, list):
        files = []
        for p in pattern:
            files.extend(fs.glob(spark, p))
        files = sorted(files, key=lambda f: f.path)
        label = ",".join(pattern)
        if must_match and not files:
            raise NoFilesMatched(f"no file matches {label}")
    else:
        files = list_files(spark, pattern, must_match)
        label = pattern
    result = FileSet(label, files)
    if not files:
        return result
    footers = read_footers(spark, [f.path for f in files]).collect()  # one row per file
    by_print: dict[str, list[str]] = {}
    for row in footers:
        if row.error is not None:
            result.unreadable[row.path] = row.error
            continue
        result.row_counts[row.path] = row.num_rows
        by_print.setdefault(row.fingerprint, []).append(row.path)
    for fingerprint, paths in sorted(by_print.items(), key=lambda kv: min(kv[1])):
        paths = sorted(paths)
        schema = _SCHEMAS.get(fingerprint)
        if schema is None:
            schema = spark.read.parquet(paths[0]).schema
            _SCHEMAS[fingerprint] = schema
        result.groups.append(SchemaGroup(schema, paths))
    return result


# Spark schema per footer fingerprint. The fingerprint is the full Parquet
# schema (physical and logical types), which determines Spark's reading of it,
# so inference runs once per distinct layout per process.
_SCHEMAS: dict[str, T.StructType] = {}


def unified_schema(fset: FileSet) -> T.StructType:
    """Union-by-name schema of a file set (first-seen order over sorted paths)."""
    labelled = []
    for group in fset.groups:
        label = group.files[0] if len(group.files) == 1 else f"{group.files[0]} and {len(group.files) - 1} more"
        labelled.append((group.files[0], label, group.schema))
    labelled.sort(key=lambda x: x[0])
    return unify_schemas([(label, schema) for _, label, schema in labelled])


def scan(
    spark: SparkSession,
    pattern: str | list[str],
    *,
    union_by_name: bool = False,
    schema: T.StructType | None = None,
    timestamp_digits: int | None = None,
    file_name_column: str | None = None,
) -> DataFrame:
    """Read a Parquet file, folder or pattern as one DataFrame.

    * default: Spark's own reader with the schema of the footers (all files
      must agree for the columns you touch);
    * ``union_by_name=True``: columns unified by name across files, with type
      promotion and NULL for columns a file lacks;
    * ``schema=...``: every file converted by name to the declared schema
      (absent columns NULL, extra columns dropped, ANSI casts).

    ``file_name_column`` adds each row's file base name. Unreadable files
    raise.
    """
    if not union_by_name and schema is None:
        paths = pattern if isinstance(pattern, list) else [fs.expand_ranges(pattern)]
        df = spark.read.parquet(*paths)
        if file_name_column:
            df = df.withColumn(file_name_column, F.col("_metadata.file_name"))
        return df
    fset = file_set(spark, pattern)
    if fset.unreadable:
        bad = ", ".join(sorted(fset.unreadable))
        raise OSError(f"unreadable Parquet files in {fset.pattern}: {bad}")
    if not fset.groups:
        raise NoFilesMatched(f"no readable Parquet file in {fset.pattern}")
    return scan_groups(spark, fset, schema=schema, timestamp_digits=timestamp_digits,
                       file_name_column=file_name_column)


def scan_groups(
    spark: SparkSession,
    fset: FileSet,
    *,
    schema: T.StructType | None = None,
    timestamp_digits: int | None = None,
    file_name_column: str | None = None,
) -> DataFrame:
    """Scan an already grouped file set under a declared or unified schema."""
    target = schema if schema is not None else unified_schema(fset)
    extra = [F.col("_metadata.file_name").alias(file_name_column)] if file_name_column else []
    parts = []
    for group in fset.groups:
        df = spark.read.schema(group.schema).parquet(*group.files)
        parts.append(conform(df, target, timestamp_digits, extra))
    return reduce(DataFrame.union, parts)
