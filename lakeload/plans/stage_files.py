"""Stage files from a source store: ask for sizes, copy, log every attempt, report.

A run leaves three tables in its log folder: ``source_files`` (what the source
lists), ``transfer_log`` (one row for each attempt to download or upload a file)
and ``target_files`` (what the target holds afterwards). They have the columns
that the audits in ``lakeload.plans.staging`` read, so those work on any run's folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.operators import sinks
from lakeload.operators.transfer import Copy, TargetError
from lakeload.plans.etl import month_strings
from lakeload.plans.tables import read_table
from lakeload.sources import fs
from lakeload.sources.footers import read_footers
from lakeload.sources.stores import Entry, Stores

LISTING = "file_id long, dataset string, month string, file_name string, url string, content_length long, last_modified timestamp_ntz, etag string"
LOG = ("attempt_id long, file_id long, file_name string, step string, attempt int, started_at timestamp_ntz, finished_at timestamp_ntz, "
       "bytes long, http_status int, status string, error string")
STORED = "file_id long, size_bytes long, stored_at timestamp_ntz"


def monthly_files(spark: SparkSession, mirror: str, start: str = trips.FIRST_MONTH, count: int = trips.PUBLISHED_MONTHS,
                  dataset: str = "fhvhv") -> DataFrame:
    """The files a mirror should have: ``dataset, month, file_name, url`` for each month."""
    names = [(m, f"{dataset}_tripdata_{m}.parquet") for m in month_strings(start, count)]
    return spark.createDataFrame([(dataset, m, name, fs.join(mirror, name)) for m, name in names], "dataset string, month string, file_name string, url string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _in_tasks(files: DataFrame, schema: str, rows_of) -> DataFrame:
    """The rows that ``rows_of`` gives for each file, worked out in as many tasks as run at once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
        fields = [(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))]
        for batch in batches:
            for file in batch.to_pylist():
                rows = list(rows_of(file))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism).mapInArrow(work, schema)


def _table(df: DataFrame, folder: str, name: str) -> DataFrame:
    sinks.write(df, fs.join(folder, f"{name}.parquet"))
    return read_table(df.sparkSession, folder, name)


def _same(stores: Stores, source: str, seen: Entry, target: str) -> bool:
    """Whether the target holds what the source has: of equal size and newer, or of equal bytes."""
    stored = stores.look(target)
    if stored is None or stored.size != seen.size:
        return False
    if seen.modified and stored.modified and seen.modified < stored.modified:
        return True
    with stores.open(source) as a, stores.open(target) as b:
        while chunk := a.read(1 << 20):
            if chunk != b.read(len(chunk)):
                return False
    return True


def stage_files(files: DataFrame, target: str, log_dir: str, *, stores: Stores | None = None, attempts: int = 3,
                pause: float = 1.0, only_changed: bool = False) -> DataFrame:
    """Copy ``files`` (see :func:`monthly_files`) into ``target`` under their names, and report on each.

    A failed attempt is repeated, ``attempts`` times in all, after a growing
    ``pause`` in seconds. A file that fails in the end neither stops the others
    nor leaves anything new under its name. With ``only_changed``, files that the
    target already holds whole and unchanged are left alone.

    Returns one row per file: ``file_name``; ``size_bytes``, as the source reports
    it; ``status``, which is ``size_unknown``, ``download_failed``,
    ``upload_failed`` or ``copied``; ``action``, which is ``missing``, ``failed``,
    ``copied``, ``replaced`` or ``kept``; ``bytes_moved``; and the size and row
    count of a file that is in the target, ``copied_bytes`` and ``rows``.
    """
    spark = files.sparkSession
    stores, target = stores or Stores.of(spark), fs.qualify(spark, target)

    def listed(file: dict) -> Iterator[tuple]:
        try:
            entry = stores.look(file["url"])
        except Exception:  # a store that doesn't answer gives no size
            entry = None
        entry = entry or Entry(None, None)
        yield file["file_id"], file["dataset"], file["month"], file["file_name"], file["url"], entry.size, entry.modified, entry.etag

    # Ids number the expected files, which are few.
    numbered = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(files.select("dataset", "month", "file_name", "url").orderBy("url").collect())],
                                     "file_id long, dataset string, month string, file_name string, url string")
    listing = _table(_in_tasks(numbered, LISTING, listed), log_dir, "source_files")
    before = {e.name: e.size for e in fs.list_dir(spark, target)}

    def transferred(file: dict) -> Iterator[tuple]:
        size, place, web = file["content_length"], fs.join(target, file["file_name"]), file["url"].startswith("http")
        if only_changed and _same(stores, file["url"], Entry(size, file["last_modified"]), place):
            return
        for attempt in range(1, attempts + 1):
            def row(step: str, began: dt.datetime, error: Exception | None, code: int | None = None) -> tuple:
                number = file["file_id"] * 1000 + 2 * attempt + (step == "upload")
                return (number, file["file_id"], file["file_name"], step, attempt, began, _now(), copy.bytes, code,
                        "failed" if error else "ok", error and f"{type(error).__name__}: {error}")

            copy, began = Copy(stores, file["url"], place), _now()
            try:
                refused = None
                try:
                    copy.fetch(size)
                except TargetError as e:  # the source delivered all that the target took
                    refused = e
                yield row("download", began, None, 200 if web else None)
                began = _now()
                try:
                    if refused:
                        raise refused
                    copy.put()
                except Exception as e:
                    yield row("upload", began, e)
                else:
                    yield row("upload", began, None)
                    return
            except Exception as e:
                yield row("download", began, e, getattr(e, "code", None))
            finally:
                copy.discard()
            time.sleep(pause * attempt if attempt < attempts else 0)

    log = _table(_in_tasks(listing.filter("content_length is not null"), LOG, transferred), log_dir, "transfer_log")
    ids = {r.file_name: r.file_id for r in numbered.collect()}
    stored = [e for e in fs.list_dir(spark, target) if e.name in ids]
    held = spark.createDataFrame([(ids[e.name], e.size, dt.datetime.fromtimestamp(e.modified_ms / 1000, dt.timezone.utc).replace(tzinfo=None)) for e in stored], STORED)
    held = _table(held, log_dir, "target_files")
    return _report(listing, log, held, stored, before)


def _report(listing: DataFrame, log: DataFrame, held: DataFrame, stored: list[fs.FileInfo], before: dict[str, int]) -> DataFrame:
    spark = listing.sparkSession
    done = log.groupBy("file_id").agg(F.bool_or(F.col("step") == "upload").alias("fetched"), F.bool_or((F.col("step") == "upload") & (F.col("status") == "ok")).alias("moved"))
    rows = read_footers(spark, [e.path for e in stored]).select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), F.col("num_rows").alias("rows"))
    earlier = spark.createDataFrame([(name, True) for name in before], "file_name string, earlier boolean")
    status = (F.when(F.col("content_length").isNull(), "size_unknown").when(F.coalesce("moved", F.lit(True)), "copied")
              .when(F.col("fetched"), "upload_failed").otherwise("download_failed"))
    action = (F.when(F.col("content_length").isNull(), "missing").when(F.col("moved").isNull(), "kept").when(~F.col("moved"), "failed")
              .when(F.col("earlier"), "replaced").otherwise("copied"))
    there = F.col("status") == "copied"
    return (listing.join(done, "file_id", "left").join(held, "file_id", "left").join(rows, "file_name", "left").join(earlier, "file_name", "left")
            .withColumn("status", status)
            .select("file_name", F.col("content_length").alias("size_bytes"), "status", action.alias("action"),
                    F.when(F.col("moved"), F.col("size_bytes")).otherwise(0).cast("long").alias("bytes_moved"),
                    F.when(there, F.col("size_bytes")).alias("copied_bytes"), F.when(there, F.col("rows")).alias("rows")))
