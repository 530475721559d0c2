"""Reading the loaded tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``):
``fhv_trips`` and ``fhv_trips_legacy`` (trip rows in the newer and older
layouts, each with its ``source_file``), ``taxi_zones`` (zone lookup),
``source_files`` (a mirror listing) and ``transfer_log`` (staging attempts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.sources import fs
from lakeload.sources.schema import union_by_name

TRIP_TABLES = ("fhv_trips", "fhv_trips_legacy")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(data_dir, f"{name}.parquet"))


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows of both layouts, unified by name, with ``source_file``.

    Zone ids widen to bigint, the legacy integer ``wav_match_flag`` becomes
    its decimal text, and ``airport_fee`` is NULL for legacy rows.
    """
    frames = [read_table(spark, data_dir, t) for t in TRIP_TABLES]
    return union_by_name(frames, list(TRIP_TABLES))
