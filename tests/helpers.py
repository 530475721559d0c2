"""Small trip files the tests build themselves, with the odd rows real files have."""

import datetime as dt
import os

from pyspark.sql import types as T

from lakeload import trips
from lakeload.operators import sinks

NEW = T.StructType([T.StructField(n, t, True) for n, t in [
    ("hvfhs_license_num", T.StringType()), ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()), ("PULocationID", T.IntegerType()),
    ("base_passenger_fare", T.DoubleType()), ("airport_fee", T.DoubleType()),
    ("wav_match_flag", T.StringType())]])
LEGACY = T.StructType([T.StructField(n, t, True) for n, t in [
    ("hvfhs_license_num", T.StringType()), ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()), ("PULocationID", T.LongType()),
    ("base_passenger_fare", T.DoubleType()), ("wav_match_flag", T.IntegerType())]])

T0 = dt.datetime(2019, 2, 3, 4, 5, 6, 789123)
LEGACY_ROWS = [
    ("HV0003", "B02510", T0, 7, 12.31, 1),
    ("HV0003", "B02510", T0, 7, 12.31, 1),          # exact repeat
    (None, None, None, None, None, None),           # a row of nulls
    ("hv0003", "b02510", dt.datetime(2019, 3, 1, 0, 0, 0, 1), 2**33, -5.0, 0),  # late, lower case
]
NEW_ROWS = [
    ("HV0005 ", "B02510", dt.datetime(2019, 8, 31, 23, 59, 59, 999999), 265, 0.0, None, "Y"),
    ("", "B02764", dt.datetime(2019, 9, 1), 0, 1e9, 2.5, " "),
    ("HV0002", "B02764", None, 999, 3.75, 0.0, None),
]


def write_file(spark, rows, schema, path, columns=None):
    df = spark.createDataFrame(rows, schema)
    if columns:
        df = df.select(*columns)
    sinks.write(df.coalesce(1), path, single_file=True)
    return path


def drifted_folder(spark, folder):
    """Three monthly files: legacy types, newer types, newer types reversed."""
    write_file(spark, LEGACY_ROWS, LEGACY, os.path.join(folder, "fhvhv_tripdata_2019-02.parquet"))
    write_file(spark, NEW_ROWS, NEW, os.path.join(folder, "fhvhv_tripdata_2019-08.parquet"))
    write_file(spark, NEW_ROWS[:1], NEW, os.path.join(folder, "fhvhv_tripdata_2019-09.parquet"),
               columns=list(reversed(NEW.names)))
    return folder


def expected_unified():
    """The rows a union-by-name scan of drifted_folder must return."""
    out = []
    for r in LEGACY_ROWS:
        out.append((r[0], r[1], r[2], r[3], r[4], None, None if r[5] is None else str(r[5])))
    for r in NEW_ROWS + NEW_ROWS[:1]:
        out.append(r)
    return out


TRIP_COLUMNS = trips.TRIP_COLUMNS
