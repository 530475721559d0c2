"""Names that follow the file set: stored views see files that land after they were defined."""

import os
import shutil
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.decode import company, company_sql
from lakeload.plans import etl
from lakeload.sources import catalog, fs
from lakeload.sources.scan import NoFilesMatched
from tests.helpers import LEGACY, LEGACY_ROWS, NEW, NEW_ROWS, drifted_folder, expected_unified, write_file


def test_name_ranges(spark):
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = ["f" + "".join(p) for n in range(1, 4) for p in product("ab-c", repeat=n)] + ["f_[x],{y}!^", "f!x", "f]"]
    bounds = [None, "fa", "fb-", "fbb", "fb", "fba-", "f]", "f!x", "f_["]
    for start, end in product(bounds, repeat=2):
        if start and end and start >= end:
            continue
        accepts = glob(fs.names_glob(start, end, "f")).accept
        got = [n for n in names if accepts(path("/d/" + n))]
        assert got == [n for n in names if (start is None or n >= start) and (end is None or n < end)], (start, end)


def test_stored_view_sees_files_that_land_later(spark, work):
    folder = os.path.join(work, "landing it's")
    pattern = os.path.join(folder, "fhvhv_tripdata_*.parquet")
    with pytest.raises(NoFilesMatched):
        etl.decoded_view(spark, pattern, "landed_trips")
    drifted_folder(spark, folder)
    etl.decoded_view(spark, pattern, "landed_trips")
    other = spark.newSession()  # the view is not bound to the session that defined it

    def rows():
        return Counter(tuple(r) for r in other.sql("SELECT * FROM landed_trips").collect())

    def decoded(unified):
        names = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
        return Counter((names.get(r[0], "Unknown"), *r[1:]) for r in unified)

    assert rows() == decoded(expected_unified())
    # One file continues the newest layout, the other lies among the old ones.
    write_file(spark, NEW_ROWS, NEW, os.path.join(folder, "fhvhv_tripdata_2020-01.parquet"))
    write_file(spark, LEGACY_ROWS, LEGACY, os.path.join(folder, "fhvhv_tripdata_2019-05.parquet"))
    write_file(spark, NEW_ROWS, NEW, os.path.join(folder, "other_2020-01.parquet"))
    assert rows() == decoded(expected_unified() + NEW_ROWS + [r for r in expected_unified()[:4]])
    plan = other.sql("EXPLAIN SELECT PULocationID FROM landed_trips WHERE PULocationID = 7").first()[0]
    assert "ReadSchema: struct<PULocationID:bigint>" in plan and "EqualTo(PULocationID,7)" in plan


def test_source_table_follows_its_files(spark, work):
    folder = drifted_folder(spark, os.path.join(work, "in"))
    os.remove(os.path.join(folder, "fhvhv_tripdata_2019-02.parquet"))  # its 2**33 fits no int
    schema = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("PULocationID", T.IntegerType()),
                           T.StructField("base_passenger_fare", T.FloatType()), T.StructField("tolls", T.FloatType())])
    source = catalog.register_source(spark, "trip_files", os.path.join(folder, "fhvhv_tripdata_20{19..25}-{01..12}.parquet"), schema, 3)
    assert source.schema == schema and source.count() == 4
    first = spark.sql("SELECT * FROM trip_files WHERE PULocationID = 265").first()
    assert first.pickup_datetime.microsecond == 999000 and first.tolls is None
    shutil.copy(os.path.join(folder, "fhvhv_tripdata_2019-08.parquet"), os.path.join(folder, "fhvhv_tripdata_2024-12.parquet"))
    shutil.copy(os.path.join(folder, "fhvhv_tripdata_2019-08.parquet"), os.path.join(folder, "fhvhv_tripdata_2024-13.parquet"))
    assert spark.sql("SELECT * FROM trip_files").count() == 7


def test_company_as_text(spark):
    codes = spark.createDataFrame([("HV0002",), ("HV0005",), ("hv0005",), ("HV0005 ",), ("",), (None,)], "hvfhs_license_num string")
    assert codes.filter(~company().eqNullSafe(F.expr(company_sql()))).count() == 0
