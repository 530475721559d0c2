"""Keep a partitioned load in line with monthly files that arrive, change or go.

Each output file holds rows of one monthly file, and the load remembers which
files those are and which version of the monthly file they came from. To replace
a republished file, its output files are exchanged, in whatever partitions they
lie. Rows of other files are neither read nor written.
"""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import trips
from lakeload.operators import sinks
from lakeload.plans.etl import partitioned_trips, read_partitioned
from lakeload.session import scoped_conf
from lakeload.sources import fs
from lakeload.sources.scan import list_files, scan

LOADED_SCHEMA = "file_name string, size long, modified_ms long, output string"
CHANGES_SCHEMA = "file_name string, change string, output_files long"
_MANIFEST = "_loaded/files.parquet"
_OWNER = "lakeload_source"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """What a synchronised load holds: the version of each monthly file, and one row for each of its output files.

    ``output`` is relative to ``target``, and NULL if the monthly file has no rows.
    """
    path = fs.join(target, _MANIFEST)
    return spark.read.schema(LOADED_SCHEMA).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], LOADED_SCHEMA)


def sync_partitioned(spark: SparkSession, source: str, target: str, *, schema: T.StructType = trips.UNIFIED_TRIP_SCHEMA,
                     compression: str = "zstd", level: int | None = 6) -> DataFrame:
    """Make the ``year=/month=`` load in ``target`` equal to a fresh load of the files that match ``source`` now.

    A file counts as republished if its size or time of change differs from what
    was loaded. Rows are decoded and keep the name of their file in
    ``source_file``. Returns one row for each file that is ``new``,
    ``republished`` or ``withdrawn``; if there is none, nothing is written.

    The new rows are written beside the target before any file moves. A sync that
    fails leaves the earlier load as it was; one whose driver dies while files
    move is completed by the next. Only file-level facts pass through the driver.
    """
    fs.finish_replacement(spark, target)
    now = {f.name: f for f in list_files(spark, source, must_match=False)}
    outputs: dict[str, list[str]] = {}
    versions: dict[str, tuple[int, int]] = {}
    for r in loaded_files(spark, target).collect():
        versions[r.file_name] = (r.size, r.modified_ms)
        outputs.setdefault(r.file_name, []).extend([r.output] if r.output else [])
    changes = {name: "republished" if name in versions else "new" for name, f in now.items()
               if versions.get(name) != (f.size, f.modified_ms)}
    changes |= {name: "withdrawn" for name in versions if name not in now}
    if not changes:
        return spark.createDataFrame([], CHANGES_SCHEMA)

    staging = fs.staging_dir(target, "sync")
    moves: list[tuple[str, str]] = []
    old = [fs.join(target, path) for name in changes for path in outputs.pop(name, [])]
    if arrived := [now[name].path for name in changes if name in now]:
        rows = partitioned_trips(scan(spark, arrived, schema=schema, file_name_column=trips.SOURCE_FILE_COLUMN))
        with scoped_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
            (rows.withColumn(_OWNER, F.col(trips.SOURCE_FILE_COLUMN)).write.partitionBy("year", "month", _OWNER)
             .option("compression", compression).option(f"parquet.compression.codec.{compression}.level", str(level or 0)).parquet(fs.join(staging, "rows")))
        version, count = staging[-12:], Counter()
        for f in sinks.staged_files(spark, fs.join(staging, "rows")):
            folder, _, owner = f.folder.rpartition(f"/{_OWNER}=")
            owner = unquote(owner)  # Spark escapes some characters in folder names
            name = f"{owner.removesuffix('.parquet')}-{version}-{count[f.folder]}.parquet"
            count[f.folder] += 1
            outputs.setdefault(owner, []).append(fs.join(folder, name))
            moves.append((f.path, fs.join(target, folder, name)))
    files = [(name, f.size, f.modified_ms, path) for name, f in now.items() for path in outputs.get(name) or [None]]
    spark.createDataFrame(files, LOADED_SCHEMA).coalesce(1).write.parquet(fs.join(staging, "loaded"))
    manifest = fs.join(target, _MANIFEST)
    old += [manifest] if fs.exists(spark, manifest) else []
    moves += [(f.path, manifest) for f in fs.list_files(spark, fs.join(staging, "loaded"))]
    fs.mkdirs(spark, target)
    fs.replace(spark, target, old, moves)
    fs.delete(spark, staging)
    return spark.createDataFrame([(name, change, len(outputs.get(name, []))) for name, change in sorted(changes.items())], CHANGES_SCHEMA)


def read_synchronised(spark: SparkSession, target: str, schema: T.StructType = trips.UNIFIED_TRIP_SCHEMA) -> DataFrame:
    """The rows of a synchronised load, with ``source_file``, ``year`` and ``month``."""
    return read_partitioned(spark, target, T.StructType([*schema.fields, T.StructField(trips.SOURCE_FILE_COLUMN, T.StringType())]))
