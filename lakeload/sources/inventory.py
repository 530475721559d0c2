"""What a file set holds, from footers only: schemas, drift and row counts.

Footers are read by a Spark job on executors; only file-level metadata
(one row per file, or per file and column) is produced, so these reports
cost the same whether a file holds a thousand rows or a billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.plans.etl import month_strings
from lakeload.sources import fs
from lakeload.sources.footers import read_footers
from lakeload.sources.scan import file_set, list_files
from lakeload.sources.schema import type_name

DESCRIBE_SCHEMA = T.StructType([
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("column_type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
])


def _describe_rows(schema: T.StructType) -> list[tuple]:
    return [(i + 1, f.name, type_name(f.dataType), bool(f.nullable)) for i, f in enumerate(schema.fields)]


def describe_file(spark: SparkSession, path: str) -> DataFrame:
    """Columns of one Parquet file: ``ordinal, column_name, column_type, nullable``.

    Reads the footer only (Spark's schema inference), never the rows.
    """
    schema = spark.read.parquet(path).schema
    return spark.createDataFrame(_describe_rows(schema), DESCRIBE_SCHEMA)


def describe_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every column of every file: ``file_name, ordinal, column_name, column_type, nullable``.

    Files are grouped by footer fingerprint; Spark infers one schema per
    group and the per-group columns are joined back to the files. A file
    that is not readable Parquet gives no rows.
    """
    fset = file_set(spark, pattern)
    files = spark.createDataFrame(
        [(fs.base_name(p), gi) for gi, g in enumerate(fset.groups) for p in g.files],
        "file_name string, group_id int")
    columns = spark.createDataFrame(
        [(gi,) + row for gi, g in enumerate(fset.groups) for row in _describe_rows(g.schema)],
        T.StructType([T.StructField("group_id", T.IntegerType(), False)] + DESCRIBE_SCHEMA.fields))
    return files.join(columns, "group_id").drop("group_id")


DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("column_type", T.StringType(), True),
    T.StructField("n_files", T.LongType(), False),
    T.StructField("first_file", T.StringType(), False),
    T.StructField("last_file", T.StringType(), False),
])


def schema_drift(spark: SparkSession, pattern: str) -> DataFrame:
    """Columns whose type differs, or which are absent, between the files of a set.

    Names match without regard to case. For each drifting column there is one
    row per type (NULL meaning "absent"), with the number of files and the
    smallest and largest file names having it. Worked out per schema group,
    so the work is proportional to groups times columns, not files.
    """
    fset = file_set(spark, pattern)
    groups = [
        ({f.name.lower(): (f.name, type_name(f.dataType)) for f in g.schema.fields},
         sorted(fs.base_name(p) for p in g.files))
        for g in fset.groups
    ]
    names: dict[str, str] = {}
    for cols, _ in groups:
        for key, (name, _) in cols.items():
            names.setdefault(key, name)
    rows = []
    for key, name in names.items():
        by_type: dict[str | None, list[str]] = {}
        for cols, files in groups:
            t = cols[key][1] if key in cols else None
            by_type.setdefault(t, []).extend(files)
        if len(by_type) > 1:
            for t, files in by_type.items():
                rows.append((name, t, len(files), min(files), max(files)))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def rows_per_file(spark: SparkSession, pattern: str) -> DataFrame:
    """Row count of each matching file, empty files included, from footers.

    Unreadable files are reported with a NULL count.
    """
    files = list_files(spark, pattern)
    footers = read_footers(spark, [f.path for f in files])
    return footers.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("num_rows").alias("rows"))


def month_coverage(spark: SparkSession, folder: str, start: str, count: int,
                   template: str = "fhvhv_tripdata_{month}.parquet") -> DataFrame:
    """For each expected month: file name, whether it exists, its row count.

    Absent files have NULL rows; empty files 0.
    """
    months = month_strings(start, count)
    expected = spark.createDataFrame(
        [(m, template.format(month=m)) for m in months], "month string, file_name string")
    present = [f for f in fs.list_dir(spark, folder) if not f.is_dir]
    wanted = {template.format(month=m) for m in months}
    paths = [f.path for f in present if f.name in wanted]
    if paths:
        counts = read_footers(spark, paths).select(
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("num_rows").alias("rows"), F.lit(True).alias("present"))
    else:
        counts = spark.createDataFrame([], "file_name string, rows bigint, present boolean")
    out = expected.join(counts, "file_name", "left")
    return out.select("month", "file_name", F.coalesce("present", F.lit(False)).alias("present"), "rows")
