"""Reports and audits against their DuckDB statements, and approximate ones against exact answers."""

import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeload.functions.decode import company
from lakeload.plans import audits, reports
from lakeload.plans.tables import trip_rows

TABLES = ("fhv_trips", "fhv_trips_legacy", "taxi_zones", "source_files", "transfer_log", "target_files")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_sorted_reports_are_sorted(spark, sf_dir):
    counts = [r.trips for r in reports.company_trip_counts(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    top = [r.trips for r in reports.base_counts_top20(spark, sf_dir).collect()]
    assert top == sorted(top, reverse=True) and len(top) == 20


@pytest.fixture(scope="module")
def exact(spark, data_root):
    t = trip_rows(spark, os.path.join(data_root, "sf0.01"))
    return t


def test_top_bases_meet_the_bounds(spark, sf_dir, exact):
    n = exact.count()
    truth = {r[0]: r[1] for r in exact.groupBy("dispatching_base_num").count().collect()}
    got = {r.dispatching_base_num: r.trips for r in reports.approx_top_bases(spark, sf_dir).collect()}
    for base, c in truth.items():
        if base is not None and c >= 0.02 * n:
            assert base in got
    for base, est in got.items():
        assert truth[base] >= 0.015 * n
        assert abs(est - truth[base]) <= 0.005 * n


def test_fare_quantiles_within_rank_error(spark, sf_dir, exact):
    got = {r.company: r for r in reports.approx_fare_quantiles(spark, sf_dir).collect()}
    fares = exact.select(company("hvfhs_license_num").alias("c"), "base_passenger_fare") \
        .filter(F.col("base_passenger_fare").isNotNull()).collect()
    by = {}
    for r in fares:
        by.setdefault(r.c, []).append(r.base_passenger_fare)
    for c, values in by.items():
        values.sort()
        n = len(values)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_distinct_bases_within_five_percent(spark, sf_dir, exact):
    from lakeload.functions.time import month_key
    truth = {r[0]: (r[1], r[2]) for r in exact.filter(F.col("pickup_datetime").isNotNull())
             .groupBy(month_key("pickup_datetime")).agg(
                 F.count(F.lit(1)), F.countDistinct("dispatching_base_num")).collect()}
    got = {r.pickup_month: (r.trips, r.bases) for r in
           reports.approx_distinct_bases_per_month(spark, sf_dir).collect()}
    assert set(got) == set(truth)
    for m, (trips, bases) in got.items():
        assert trips == truth[m][0]
        assert abs(bases - truth[m][1]) <= 0.05 * truth[m][1]
