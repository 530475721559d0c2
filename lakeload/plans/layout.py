"""Maintaining a ``year=/month=`` trip layout: append, replace, reconcile, compact."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import trips
from lakeload.operators import sinks, sizing
from lakeload.plans.etl import partitioned_trips, read_partitioned
from lakeload.sources import fs
from lakeload.sources.catalog import move_partition
from lakeload.sources.scan import scan


def replace_partitions(spark: SparkSession, files: str | list[str], target: str,
                       filename: str = "fhvhv_tripdata_{i}") -> list[sinks.WrittenFile] | None:
    """Reload ``files`` into ``target``, replacing exactly the partitions they touch.

    The new rows are staged first, so a failed reload leaves the target as it
    was; then each touched partition folder is swapped for the staged one.
    Reloading the same files again gives the same result.
    """
    df = partitioned_trips(scan(spark, files, schema=trips.UNIFIED_TRIP_SCHEMA))
    return sinks.write(df, target, mode="overwrite_partitions", partition_by=["year", "month"],
                       compression="zstd", level=6, filename=filename)


def append_month(spark: SparkSession, file: str, target: str) -> list[sinks.WrittenFile] | None:
    """Add one newly arrived monthly file to a partitioned output.

    Its rows join whatever partitions they fall in; existing files stay.
    Output files are named after the source file (``<stem>-<i>.parquet``)
    and any earlier output of the same file is replaced, so adding the same
    file twice does not duplicate its rows.
    """
    stem = fs.base_name(file).rsplit(".parquet", 1)[0]
    df = partitioned_trips(scan(spark, [file], schema=trips.UNIFIED_TRIP_SCHEMA))
    return sinks.write(df, target, mode="overwrite_template", partition_by=["year", "month"],
                       compression="zstd", level=6, filename=stem + "-{i}")


def reconcile_partition_counts(inputs: DataFrame, output_path: str, output_schema: T.StructType,
                               time_col: str = trips.PICKUP_COLUMN) -> DataFrame:
    """Rows per ``(year, month)`` expected from the inputs versus read back.

    Both sides are aggregated before they meet, and matched with a
    NULL-safe full outer join, so the NULL-pickup partition is compared too.
    """
    spark = inputs.sparkSession
    want = inputs.groupBy(F.year(time_col).alias("year"), F.month(time_col).alias("month")).agg(
        F.count(F.lit(1)).alias("input_rows"))
    have = read_partitioned(spark, output_path, output_schema).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("output_rows"))
    h = have.select(F.col("year").alias("h_year"), F.col("month").alias("h_month"), "output_rows")
    joined = want.join(
        h, want["year"].eqNullSafe(h["h_year"]) & want["month"].eqNullSafe(h["h_month"]), "full")
    year = F.when(F.col("input_rows").isNotNull(), F.col("year")).otherwise(F.col("h_year"))
    month = F.when(F.col("input_rows").isNotNull(), F.col("month")).otherwise(F.col("h_month"))
    inp = F.coalesce("input_rows", F.lit(0))
    out = F.coalesce("output_rows", F.lit(0))
    return joined.select(year.alias("year"), month.alias("month"), inp.alias("input_rows"),
                         out.alias("output_rows"), (inp == out).alias("matched"))


def compact_partitions(spark: SparkSession, table: str, target_bytes: int, *, compression: str = "zstd", level: int | None = 6) -> DataFrame:
    """Rewrite partitions of ``table`` whose files are too small or too large into files near ``target_bytes``.

    Afterwards each partition has files of at most 1.25 times the target and at
    most one below half of it. The table is one of
    :func:`lakeload.sources.catalog.register_partitioned`. New files are complete
    before the catalog points the partition to their folder, so a query reads
    either the earlier files or the new ones. The earlier files stay, for queries
    that still use them; add later rows through the table's name.

    Returns one row per partition: its columns, ``rows``, ``files``, and in
    ``replaced`` the folder that can be deleted, or NULL if nothing changed.
    """
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    rows = spark.table(table)
    inside = T.StructType([f for f in rows.schema.fields if f.name not in keys])
    files = sizing.sized_files(rows, *keys)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type
    version = fs.join(location, f"_compacted-{uuid.uuid4().hex[:12]}")

    def write(again: DataFrame, folder: str) -> None:
        (again.write.partitionBy(sizing.NEW_FILE).option("compression", compression)
         .option(f"parquet.compression.codec.{compression}.level", str(level or 0)).parquet(folder))

    earlier = {f.path: f for f in files}
    new: dict[tuple, list[sizing.SizedFile]] = {}
    for f in sizing.fit_sizes(spark, files, target_bytes, inside, fs.join(version, "_staging"), write, whole_groups=True):
        if f.path not in earlier:
            new.setdefault(f.group, []).append(f)
    replaced = {f.group: fs.parent(f.path) for f in files if f.group in new}
    folders = {values: fs.join(version, *(f"{k}={sinks.NULL_PARTITION if v is None else v}" for k, v in zip(keys, values))) for values in new}
    fs.rename_many(spark, [(f.path, fs.join(folders[values], f"part-{i:05d}.parquet")) for values, some in new.items() for i, f in enumerate(some)])
    for values, folder in folders.items():
        move_partition(spark, table, dict(zip(keys, values)), folder)
    fs.delete_many(spark, [e.path for e in fs.list_dir(spark, version) if e.name.startswith("_staging")])
    found = spark.table(table).groupBy(*keys).agg(F.count("*").alias("rows"), F.countDistinct("_metadata.file_path").alias("files"))
    kinds = T.StructType([*(rows.schema[k] for k in keys), T.StructField("replaced", T.StringType())])
    moved = spark.createDataFrame([(*values, folder) for values, folder in replaced.items()], kinds).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return found.join(moved, same, "left").select(*keys, "rows", "files", "replaced")


def partition_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Per ``year=/month=`` partition: file count and byte spread, to plan compaction.

    Built from Spark's file listing of the layout (content is not read), so
    it is a distributed listing job however many partitions there are.
    """
    listing = (spark.read.format("binaryFile").option("basePath", path)
               .load(fs.join(path, "year=*", "month=*")).select("path", "length"))
    keyed = listing.select(
        F.regexp_extract("path", r"/year=([^/]*)/", 1).alias("y"),
        F.regexp_extract("path", r"/month=([^/]*)/", 1).alias("m"),
        "length")
    null = sinks.NULL_PARTITION
    return keyed.groupBy(
        F.when(F.col("y") == null, None).otherwise(F.col("y").cast("int")).alias("year"),
        F.when(F.col("m") == null, None).otherwise(F.col("m").cast("int")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.min("length").alias("min_bytes"),
        F.max("length").alias("max_bytes"),
    )
