"""Comparing two small loads, with results worked out by hand."""

import datetime as dt

from lakeload.plans.load_checks import compare_loads


def test_counts_extra_copies_per_month(spark):
    march, april = dt.datetime(2020, 3, 1, 0, 0, 0, 123456), dt.datetime(2020, 4, 1)
    a = spark.createDataFrame(
        [(march, 0.1), (march, 0.1), (march, None), (april, 1.0), (None, 2.0)], "pickup_datetime timestamp_ntz, fare double")
    cut = march.replace(microsecond=123000)
    b = spark.createDataFrame(
        [(cut, 0.1), (cut, None), (cut, None), (cut, None), (None, 2.0)], "pickup_datetime timestamp_ntz, fare float")
    got = {r.pickup_month: tuple(r)[1:] for r in compare_loads(a, b, 3).collect()}
    assert got == {"2020-03": (3, 4, 1, 2, False), "2020-04": (1, 0, 1, 0, False), None: (1, 1, 0, 0, True)}
    assert compare_loads(a.limit(0), b.limit(0)).count() == 0
