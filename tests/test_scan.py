import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from lakeload.sources import inventory
from lakeload.sources.scan import NoFilesMatched, file_set, scan
from tests.helpers import NEW, NEW_ROWS, drifted_folder, expected_unified, write_file


@pytest.fixture()
def drifted(spark, work):
    return drifted_folder(spark, os.path.join(work, "in"))


def test_union_by_name_unifies_types_and_keeps_every_row(spark, drifted):
    df = scan(spark, os.path.join(drifted, "fhvhv_tripdata_*.parquet"), union_by_name=True)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert df.columns == ["hvfhs_license_num", "dispatching_base_num", "pickup_datetime",
                          "PULocationID", "base_passenger_fare", "airport_fee", "wav_match_flag"]
    assert types["PULocationID"] == T.LongType() and types["wav_match_flag"] == T.StringType()
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected_unified())


def test_one_scan_per_schema_group(spark, drifted):
    fset = file_set(spark, os.path.join(drifted, "*.parquet"))
    assert len(fset.groups) == 3  # the reversed file has its own footer layout
    df = scan(spark, os.path.join(drifted, "*.parquet"), union_by_name=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3


def test_declared_schema_converts_each_file(spark, drifted):
    declared = T.StructType([
        T.StructField("PULocationID", T.IntegerType()), T.StructField("wav_match_flag", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("absent", T.FloatType())])
    df = scan(spark, [os.path.join(drifted, "fhvhv_tripdata_2019-08.parquet")], schema=declared,
              timestamp_digits=3)
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    assert all(r[3] is None for r in rows)
    assert {r[2].microsecond % 1000 for r in rows if r[2]} == {0}
    # the legacy file holds a zone id beyond int range: converting it must fail
    with pytest.raises(Exception):
        scan(spark, os.path.join(drifted, "*.parquet"), schema=declared).collect()


def test_range_pattern_skips_absent_and_decoys(spark, drifted):
    for name in ("fhvhv_tripdata_2018-12.parquet", "fhvhv_tripdata_2019-13.parquet",
                 "other_2019-08.parquet"):
        write_file(spark, NEW_ROWS, NEW, os.path.join(drifted, name))
    df = scan(spark, os.path.join(drifted, "fhvhv_tripdata_20{19..25}-{01..12}.parquet"),
              union_by_name=True, file_name_column="file_name")
    assert sorted({r.file_name for r in df.collect()}) == [
        "fhvhv_tripdata_2019-02.parquet", "fhvhv_tripdata_2019-08.parquet",
        "fhvhv_tripdata_2019-09.parquet"]
    with pytest.raises(NoFilesMatched):
        scan(spark, os.path.join(drifted, "fhvhv_tripdata_20{30..31}-{01..12}.parquet"),
             union_by_name=True)


def test_footer_reports_with_empty_and_corrupt_files(spark, drifted):
    write_file(spark, [], NEW, os.path.join(drifted, "fhvhv_tripdata_2019-10.parquet"))
    with open(os.path.join(drifted, "fhvhv_tripdata_2019-11.parquet"), "wb") as f:
        f.write(b"not parquet at all")  # made-up corrupt file for the test
    open(os.path.join(drifted, "fhvhv_tripdata_2019-12.parquet"), "wb").close()
    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    counts = {r.file_name: r.rows for r in inventory.rows_per_file(spark, pattern).collect()}
    assert counts["fhvhv_tripdata_2019-02.parquet"] == 4
    assert counts["fhvhv_tripdata_2019-10.parquet"] == 0
    assert counts["fhvhv_tripdata_2019-11.parquet"] is None
    described = inventory.describe_files(spark, pattern).collect()
    assert {r.file_name for r in described} == {
        "fhvhv_tripdata_2019-02.parquet", "fhvhv_tripdata_2019-08.parquet",
        "fhvhv_tripdata_2019-09.parquet", "fhvhv_tripdata_2019-10.parquet"}
    wav = {(r.file_name, r.column_type) for r in described if r.column_name == "wav_match_flag"}
    assert ("fhvhv_tripdata_2019-02.parquet", "int") in wav
    drift = {(r.column_name, r.column_type): r.n_files for r in
             inventory.schema_drift(spark, pattern).collect()}
    assert drift == {("PULocationID", "bigint"): 1, ("PULocationID", "int"): 3,
                     ("airport_fee", None): 1, ("airport_fee", "double"): 3,
                     ("wav_match_flag", "int"): 1, ("wav_match_flag", "string"): 3}
    coverage = {r.month: (r.present, r.rows) for r in
                inventory.month_coverage(spark, drifted, "2019-01", 3).collect()}
    assert coverage == {"2019-01": (False, None), "2019-02": (True, 4), "2019-03": (False, None)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, drifted):
    from pyspark.sql import functions as F

    from lakeload.operators.aggregate import count_rows, license_counts

    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    df = scan(spark, pattern, union_by_name=True)
    plan = _plan(license_counts(df))
    assert "ReadSchema: struct<hvfhs_license_num:string>" in plan
    assert "ReadSchema: struct<>" in _plan(count_rows(scan(spark, pattern)))
    filtered = _plan(df.filter(F.col("dispatching_base_num") == "B02764").select("pickup_datetime"))
    assert "PushedFilters: [IsNotNull(dispatching_base_num), EqualTo(dispatching_base_num,B02764)]" in filtered


def test_partition_filters_prune_folders(spark, work, drifted):
    from pyspark.sql import functions as F

    from lakeload.plans import etl

    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    schema = scan(spark, pattern, union_by_name=True).schema
    out = os.path.join(work, "out")
    etl.etl_partitioned(spark, pattern, out, schema=schema)
    plan = _plan(etl.read_partitioned(spark, out, schema).filter((F.col("year") == 2019) & (F.col("month") == 8)))
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
