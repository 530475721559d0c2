"""ETL of monthly trip files: read despite drift, decode, write in a chosen layout.

Every job here keeps rows whole: rows out equal rows in, repeats included,
nothing filtered. The only transform is the license decode (plus calendar
keys where the layout needs them); the work is in reading files whose
schemas disagree and in controlling the output layout.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import trips
from lakeload.functions.decode import company, company_sql
from lakeload.functions.time import month_key, with_year_month
from lakeload.operators import sinks
from lakeload.operators.project import select_except
from lakeload.sources import fs
from lakeload.sources.catalog import (
    define_view,
    files_sql,
    insert_into,
    register_source,
    register_target,
)
from lakeload.sources.scan import scan

PARTITION_SCHEMA = [T.StructField("year", T.IntegerType(), True),
                    T.StructField("month", T.IntegerType(), True)]


def decode_trips(df: DataFrame, column: str = trips.LICENSE_COLUMN) -> DataFrame:
    """Replace the license code with the company name, keeping every other column."""
    return select_except(df, [column], [company(column).alias(column)])


def partitioned_trips(df: DataFrame, time_col: str = trips.PICKUP_COLUMN) -> DataFrame:
    """Decoded trips with calendar ``year`` and ``month`` of the pickup."""
    return with_year_month(decode_trips(df), time_col)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ``year=/month=`` layout back with typed partition values.

    ``schema`` is the data columns; ``year`` and ``month`` come last as INT,
    and the NULL partition reads back as NULL.
    """
    full = T.StructType(list(schema.fields) + PARTITION_SCHEMA)
    return spark.read.schema(full).parquet(path)


def etl_flat(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    single_file: bool = False,
    compression: str | None = None,
    level: int | None = None,
) -> DataFrame:
    """All files unified by name and decoded, to one unpartitioned output.

    Writes in parallel into the ``target`` folder (overwritten), or exactly
    one file at ``target`` when ``single_file``. Returns the decoded rows as
    planned (not read back).
    """
    decoded = decode_trips(scan(spark, source, union_by_name=True))
    sinks.write(decoded, target, mode="overwrite", single_file=single_file,
                compression=compression, level=level)
    return decoded


def decoded_view(spark: SparkSession, source: str, view: str, column: str = trips.LICENSE_COLUMN) -> DataFrame:
    """Store the unify-and-decode transform as view ``view`` over all files that match ``source``, now or later."""
    decoded = f"SELECT {company_sql(column)} AS {column}, * EXCEPT ({column})"
    return define_view(spark, view, f"{decoded} FROM (\n{files_sql(spark, source)})")


def etl_view_export(spark: SparkSession, source: str, view: str, target: str) -> DataFrame:
    """Store the unify-and-decode transform as view ``view``, then export it."""
    exported = decoded_view(spark, source, view)
    sinks.write(exported, target, mode="overwrite")
    return exported


def etl_partitioned(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    time_col: str = trips.PICKUP_COLUMN,
    compression: str = "zstd",
    level: int | None = 6,
    filename: str | None = "fhvhv_tripdata_{i}",
    mode: str = "overwrite_partitions",
    files_per_partition: int | None = None,
    schema: T.StructType | None = trips.UNIFIED_TRIP_SCHEMA,
) -> list[sinks.WrittenFile] | None:
    """Unify, decode, add pickup year and month, write ``year=Y/month=M`` folders.

    Rows are converted by name to ``schema`` (the unified trip schema), so
    loads of different file subsets write the same types into the layout;
    ``schema=None`` keeps the types the files unify to.

    The default ``overwrite_partitions`` replaces exactly the partitions this
    run writes, so one call must include every input that feeds them. No
    shuffle: monthly input is already clustered by month, and Spark's writer
    routes rows to folders within each task.
    """
    raw = scan(spark, source, schema=schema) if schema is not None else scan(
        spark, source, union_by_name=True)
    df = partitioned_trips(raw, time_col)
    return sinks.write(
        df, target, mode=mode, partition_by=["year", "month"], compression=compression,
        level=level, filename=filename, files_per_partition=files_per_partition,
    )


def etl_monthly_files(
    spark: SparkSession,
    source: str,
    directory: str,
    *,
    schema: T.StructType = trips.DECLARED_TRIP_SCHEMA,
    timestamp_digits: int = trips.DECLARED_TIMESTAMP_DIGITS,
    time_col: str = trips.PICKUP_COLUMN,
    template: str = "fhvhv_tripdata_{key}.parquet",
) -> list[sinks.WrittenFile]:
    """Range scan under a declared schema, decode, one file per pickup month."""
    df = decode_trips(scan(spark, source, schema=schema, timestamp_digits=timestamp_digits))
    return sinks.write_per_key(df, directory, month_key(time_col), template)


def etl_table_to_table(
    spark: SparkSession,
    source_pattern: str,
    source_name: str,
    target_name: str,
    target_location: str,
    *,
    schema: T.StructType = trips.DECLARED_TRIP_SCHEMA,
    timestamp_digits: int = trips.DECLARED_TIMESTAMP_DIGITS,
    target_file_bytes: int | None = 1 << 30,
) -> None:
    """Append all files, read through a declared source table, to a typed target.

    The source table binds ``schema`` to the files without copying them; the
    target is an unmanaged Parquet table at ``target_location`` (files already
    there stay). Rows are decoded and inserted by position, in files rolled
    over near ``target_file_bytes``. Running twice appends twice.
    """
    source = register_source(spark, source_name, source_pattern, schema, timestamp_digits)
    register_target(spark, target_name, target_location, schema)
    decoded = decode_trips(source)
    insert_into(decoded, target_name, target_file_bytes=target_file_bytes)


@dataclass
class MonthResult:
    file_name: str
    status: str
    rows_written: int | None
    error: str | None
    elapsed_s: float


RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("elapsed_s", T.DoubleType(), True),
    ]
)


def month_strings(start: str, count: int) -> list[str]:
    """``count`` consecutive ``yyyy-MM`` months from ``start``."""
    y, m = (int(x) for x in start.split("-"))
    out = []
    for i in range(max(0, count)):
        idx = (y * 12 + m - 1) + i
        out.append(f"{idx // 12:04d}-{idx % 12 + 1:02d}")
    return out


def _one_file(spark: SparkSession, source_dir: str, target_dir: str, stem: str,
              transform) -> MonthResult:
    started = time.monotonic()
    path = fs.join(source_dir, f"{stem}.parquet")
    if not fs.exists(spark, path):
        return MonthResult(stem, "missing", None, None, time.monotonic() - started)
    try:
        df = transform(spark.read.parquet(path))
        obs = Observation(f"rows_{stem}_{int(time.time_ns())}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        sinks.write(observed, fs.join(target_dir, stem), mode="overwrite")
        rows = obs.get.get("rows", 0)
        return MonthResult(stem, "ok", int(rows), None, time.monotonic() - started)
    except Exception as exc:  # one bad file must not stop the others
        return MonthResult(stem, "failed", None, f"{type(exc).__name__}: {exc}", time.monotonic() - started)


def etl_per_file(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    months: list[str],
    *,
    template: str = "fhvhv_tripdata_{month}",
    transform=decode_trips,
    max_concurrent: int = 4,
    report_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode each monthly file on its own into ``target_dir/<stem>``.

    Each month is one distributed read-decode-write job with its own schema,
    submitted from a small thread pool. A missing file is ``missing``; a
    file that cannot be read or written is ``failed`` and leaves that month's
    earlier output intact; the others go on. Returns the run report, and
    stores it at ``report_path`` when given. ``strict`` raises at the end if
    any month did not finish ``ok``.
    """
    stems = [template.format(month=m) for m in months]
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        results = list(pool.map(lambda s: _one_file(spark, source_dir, target_dir, s, transform), stems))
    report = spark.createDataFrame(
        [(r.file_name, r.status, r.rows_written, r.error, r.elapsed_s) for r in results],
        RUN_REPORT_SCHEMA,
    )
    if report_path:
        sinks.write(report.coalesce(1), report_path, mode="overwrite")
    if strict and any(r.status != "ok" for r in results):
        bad = [r.file_name for r in results if r.status != "ok"]
        raise RuntimeError(f"months not loaded: {', '.join(bad)}")
    return report


RESUME_REPORT_SCHEMA = T.StructType(
    list(RUN_REPORT_SCHEMA.fields) + [T.StructField("redone", T.BooleanType(), False)]
)


def etl_per_file_resume(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    months: list[str],
    report_path: str,
    *,
    template: str = "fhvhv_tripdata_{month}",
    transform=decode_trips,
    max_concurrent: int = 4,
) -> DataFrame:
    """Restart the per-file ETL: redo months whose last status is not ``ok``.

    Reads the stored run report (absent means nothing ran), processes only
    months missing from it or not ``ok``, and stores the merged report
    back at ``report_path``. Outputs are overwritten per month, so a redone
    month holds exactly its file's rows, as after one clean run.
    """
    stems = [template.format(month=m) for m in months]
    done: dict[str, tuple] = {}
    if fs.exists(spark, report_path):
        prior = spark.read.schema(RUN_REPORT_SCHEMA).parquet(report_path)
        ok = prior.filter(F.col("status") == "ok").dropDuplicates(["file_name"])
        # file-level metadata only: one row per month at most
        for r in ok.collect():
            done[r.file_name] = (r.file_name, r.status, r.rows_written, r.error, r.elapsed_s)
    todo = [s for s in stems if s not in done]
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        fresh = {r.file_name: r for r in pool.map(
            lambda s: _one_file(spark, source_dir, target_dir, s, transform), todo)}
    rows = []
    for s in stems:
        if s in fresh:
            r = fresh[s]
            rows.append((r.file_name, r.status, r.rows_written, r.error, r.elapsed_s, True))
        else:
            rows.append(done[s] + (False,))
    report = spark.createDataFrame(rows, RESUME_REPORT_SCHEMA)
    sinks.write(report.drop("redone").coalesce(1), report_path, mode="overwrite")
    return report
