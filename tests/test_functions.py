import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeload.functions import company, flag_is_yes, month_key, truncate_timestamp
from lakeload.functions.time import file_month, seconds_between
from lakeload.plans.etl import month_strings
from lakeload.sources.fs import expand_ranges


def test_decode_golden_cases(spark):
    rows = [("HV0002",), ("HV0003",), ("HV0004",), ("HV0005",), (None,), ("",), ("hv0003",),
            ("HV0009",), ("Uber",), ("HV0005 ",)]
    df = spark.createDataFrame(rows, "code string")
    got = [r[0] for r in df.select(company("code")).collect()]
    assert got == ["Juno", "Uber", "Via", "Lyft"] + ["Unknown"] * 6


def test_decode_is_not_idempotent(spark):
    df = spark.createDataFrame([("HV0003",)], "code string")
    twice = df.select(company(company("code")).alias("c")).first().c
    assert twice == "Unknown"


def test_month_key_and_year_month_ignore_session_zone(spark):
    # 02:30 on 2019-03-10 does not exist in New York; zoneless values keep it.
    df = spark.createDataFrame(
        [(dt.datetime(2019, 3, 10, 2, 30),), (dt.datetime(2019, 2, 1, 0, 30),), (None,)],
        "t timestamp_ntz")
    got = df.select(month_key("t").alias("k"), F.year("t").alias("y"), F.month("t").alias("m"),
                    F.hour("t").alias("h")).collect()
    assert [tuple(r) for r in got] == [("2019-03", 2019, 3, 2), ("2019-02", 2019, 2, 0),
                                       (None, None, None, None)]


def test_truncate_timestamp_floors_to_milliseconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 2, 25, 7, 27, 43),), (dt.datetime(2019, 2, 25, 7, 27, 43, 123999),),
         (dt.datetime(1969, 12, 31, 23, 59, 59, 999999),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(truncate_timestamp("t", 3)).collect()]
    assert got == [dt.datetime(2019, 2, 25, 7, 27, 43), dt.datetime(2019, 2, 25, 7, 27, 43, 123000),
                   dt.datetime(1969, 12, 31, 23, 59, 59, 999000), None]


def test_seconds_between_is_exact_across_dst(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 3, 10, 1, 59), dt.datetime(2019, 3, 10, 3, 1, 0, 500000)),
         (dt.datetime(2019, 3, 10, 3, 0), dt.datetime(2019, 3, 10, 2, 59))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(seconds_between("a", "b")).collect()]
    assert got == [3720.5, -60.0]


def test_flags_and_file_month(spark):
    df = spark.createDataFrame([(" y",), ("N",), (None,), ("1",), (" ",)], "f string")
    got = [r[0] for r in df.select(flag_is_yes("f", also=("1",))).collect()]
    assert got == [True, False, False, True, False]
    names = spark.createDataFrame([("fhvhv_tripdata_2019-02.parquet",), ("other.parquet",)], "n string")
    assert [r[0] for r in names.select(file_month("n")).collect()] == ["2019-02", None]


def test_month_series():
    assert month_strings("2019-02", 2) == ["2019-02", "2019-03"]
    assert month_strings("2019-02", 72)[-1] == "2025-01"
    assert month_strings("2019-02", 0) == []
    assert month_strings("2019-12", 2) == ["2019-12", "2020-01"]


def test_range_pattern_keeps_padding():
    p = expand_ranges("x_20{19..25}-{01..12}.parquet")
    years, months = p[len("x_20{"):].split("}-{")
    assert years.split(",") == [str(y) for y in range(19, 26)]
    assert months.rstrip("}.parquet").split(",") == [f"{m:02d}" for m in range(1, 13)]
    assert len(years.split(",")) * len(months.rstrip("}.parquet").split(",")) == 84
