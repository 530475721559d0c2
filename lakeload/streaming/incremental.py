"""Structured Streaming over a folder where monthly trip files land.

Two shapes:

* :func:`stream_etl` publishes every landed file's rows, decoded. Files may
  disagree on types, and a file stream has one physical schema, so the
  stream carries only the paths of new files (``binaryFile`` with the
  content pruned); each micro-batch scans its files per schema group,
  converts them to the unified schema and writes them to a folder of its own.
  A replayed batch replaces exactly that folder, so the sink holds every row
  once across restarts, and no trigger looks at what earlier ones wrote.
* The running aggregates read only columns whose type every file shares
  (the raw license code, the pickup time, the file name), so they are plain
  streaming aggregations with checkpointed state. State is bounded by the
  number of groups (codes, company-hours, files), never by rows. Results that
  grow with time are kept by month, and a trigger merges the groups that
  changed into their months; all other months stay as they are.

Progress lives in the checkpoint folder: a restart picks up only files not
yet processed. ``trigger_once`` runs everything available and stops, for
scheduled catch-up runs; otherwise a trigger fires every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeload import trips
from lakeload.functions.decode import company
from lakeload.functions.time import file_month, month_key
from lakeload.operators import sinks
from lakeload.plans.etl import decode_trips
from lakeload.sources import fs
from lakeload.sources.scan import scan


_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Folders of a batch and of a month in the outputs.
_BATCH, _MONTH = "lakeload_batch", "lakeload_month"


def _start(writer, checkpoint: str, interval: str | None, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(
        processingTime=interval or "1 second")
    return writer.start()


def stream_etl(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    *,
    glob: str = trips.MONTHLY_FILE_GLOB,
    schema: T.StructType = trips.UNIFIED_TRIP_SCHEMA,
    transform=decode_trips,
    interval: str = "1 second",
    trigger_once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode each newly landed file and publish its rows into ``sink``."""
    paths = (spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        paths = paths.option("maxFilesPerTrigger", str(max_files_per_trigger))
    paths = paths.load(landing).select("path")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # file-level metadata of this micro-batch only
        files = sorted(r.path for r in batch.collect())
        if not files:
            return
        rows = transform(scan(spark, files, schema=schema))
        sinks.write(rows, fs.join(sink, f"{_BATCH}={batch_id}"))

    return _start(paths.writeStream.foreachBatch(publish), checkpoint, interval, trigger_once)


def _replace_result(result: str):
    """For results of a few rows: each trigger writes all of them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write(batch.coalesce(1), result, mode="overwrite")
    return write


def _merge_result(result: str, keys: list[str], month: Column):
    """For results that grow: each trigger replaces changed groups, in the months that they belong to.

    A batch holds the present values of these groups, so merging it twice
    changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn(_MONTH, F.coalesce(month, F.lit("none"))).persist()  # used three times, computed once
        try:
            months = [r[0] for r in changed.select(_MONTH).distinct().collect()]  # one row for each month that changed
            folders = [fs.join(result, f"{_MONTH}={m}") for m in months]
            there = [folder for folder in folders if fs.exists(spark, folder)]
            rows = changed
            if there:
                earlier = spark.read.schema(changed.schema).option("basePath", result).parquet(*there)
                rows = earlier.join(changed, keys, "left_anti").select(*changed.columns).union(changed)
            if months:
                sinks.write(rows.repartition(_MONTH), result, mode="overwrite_partitions", partition_by=[_MONTH])
        finally:
            changed.unpersist()
    return write


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The present state of a running aggregate."""
    return spark.read.parquet(result).drop(_MONTH)


def _typed_stream(spark: SparkSession, landing: str, glob: str, columns: str) -> DataFrame:
    return (spark.readStream.schema(columns).option("pathGlobFilter", glob).parquet(landing))


def stream_license_counts(spark: SparkSession, landing: str, result: str, checkpoint: str, *,
                          glob: str = trips.MONTHLY_FILE_GLOB, interval: str = "1 second",
                          trigger_once: bool = False) -> StreamingQuery:
    """Running trip counts per raw license code (exact compare, NULL a group)."""
    rows = _typed_stream(spark, landing, glob, f"{trips.LICENSE_COLUMN} string")
    counts = rows.groupBy(trips.LICENSE_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_result(result))
    return _start(writer, checkpoint, interval, trigger_once)


def stream_trips_per_hour(spark: SparkSession, landing: str, result: str, checkpoint: str, *,
                          glob: str = trips.MONTHLY_FILE_GLOB, interval: str = "1 second",
                          trigger_once: bool = False) -> StreamingQuery:
    """Trips per company per pickup hour; late rows update hours already reported.

    No watermark: a trip filed months late still counts in its own hour, and
    the state stays bounded by companies times hours in the data's span.
    """
    rows = _typed_stream(spark, landing, glob,
                         f"{trips.LICENSE_COLUMN} string, {trips.PICKUP_COLUMN} timestamp_ntz")
    pickup = F.col(trips.PICKUP_COLUMN)
    hourly = (rows.filter(pickup.isNotNull())
              .groupBy(company(trips.LICENSE_COLUMN).alias("company"), F.window(pickup, "1 hour"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .select("company", F.col("window.start").alias("window_start"), "trips"))
    merge = _merge_result(result, ["company", "window_start"], month_key("window_start"))
    writer = hourly.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, interval, trigger_once)


def stream_rows_per_file(spark: SparkSession, landing: str, result: str, checkpoint: str, *,
                         glob: str = trips.MONTHLY_FILE_GLOB, interval: str = "1 second",
                         trigger_once: bool = False) -> StreamingQuery:
    """Rows received from each landed file (files with at least one row)."""
    rows = _typed_stream(spark, landing, glob, f"{trips.LICENSE_COLUMN} string")
    per_file = rows.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"))
    merge = _merge_result(result, ["file_name"], file_month("file_name"))
    writer = per_file.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, interval, trigger_once)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType = trips.UNIFIED_TRIP_SCHEMA) -> DataFrame:
    """The rows an incremental load has published so far."""
    if not fs.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).drop(_BATCH)
