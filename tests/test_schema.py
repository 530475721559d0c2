import pytest
from pyspark.sql import types as T

from lakeload.sources.schema import SchemaConflict, conform, promote, unify_schemas


def test_promotion_rules():
    assert promote(T.IntegerType(), T.LongType()) == T.LongType()
    assert promote(T.IntegerType(), T.DoubleType()) == T.DoubleType()
    assert promote(T.LongType(), T.FloatType()) == T.DoubleType()
    assert promote(T.IntegerType(), T.StringType()) == T.StringType()
    assert promote(T.TimestampNTZType(), T.StringType()) == T.StringType()
    assert promote(T.TimestampNTZType(), T.IntegerType()) is None


def test_unify_keeps_place_of_late_columns_and_ignores_case():
    old = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("c", T.IntegerType())])
    new = T.StructType([T.StructField("A", T.LongType()), T.StructField("b", T.DoubleType()),
                        T.StructField("c", T.StringType())])
    u = unify_schemas([("old.parquet", old), ("new.parquet", new)])
    assert [(f.name, f.dataType) for f in u.fields] == [
        ("a", T.LongType()), ("b", T.DoubleType()), ("c", T.StringType())]


def test_unify_conflict_names_column_and_files():
    a = T.StructType([T.StructField("t", T.TimestampNTZType())])
    b = T.StructType([T.StructField("t", T.IntegerType())])
    with pytest.raises(SchemaConflict, match="'t'.*x.parquet.*y.parquet"):
        unify_schemas([("x.parquet", a), ("y.parquet", b)])


def test_conform_casts_fills_and_drops(spark):
    df = spark.createDataFrame([(1, 2**40, "z")], "A int, big bigint, extra string")
    target = T.StructType([T.StructField("a", T.StringType()), T.StructField("missing", T.DoubleType())])
    row = conform(df, target).first()
    assert tuple(row) == ("1", None)
    narrow = T.StructType([T.StructField("big", T.IntegerType())])
    with pytest.raises(Exception):
        conform(df, narrow).collect()
