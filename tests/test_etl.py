"""End-to-end jobs on small trip files the tests build: rows out equal rows in."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.plans import etl, layout
from lakeload.sources import catalog, fs
from lakeload.sources.scan import scan
from lakeload.streaming import incremental
from tests.helpers import NEW, NEW_ROWS, drifted_folder, expected_unified, write_file


@pytest.fixture()
def drifted(spark, work):
    return drifted_folder(spark, os.path.join(work, "in"))


def _decoded(rows):
    names = dict(trips.LICENSE_COMPANIES)
    return Counter((names.get(r[0], "Unknown"),) + tuple(r[1:]) for r in rows)


def test_per_file_isolates_failures(spark, work, drifted):
    write_file(spark, [], NEW, os.path.join(drifted, "fhvhv_tripdata_2019-06.parquet"))
    with open(os.path.join(drifted, "fhvhv_tripdata_2019-05.parquet"), "wb") as f:
        f.write(b"<html>an error page, not data</html>")  # made-up bad download for the test
    open(os.path.join(drifted, "fhvhv_tripdata_2019-07.parquet"), "wb").close()
    out = os.path.join(work, "out")
    months = etl.month_strings("2019-02", 7)
    report = {r.file_name: r for r in etl.etl_per_file(spark, drifted, out, months).collect()}
    status = {k: (v.status, v.rows_written) for k, v in report.items()}
    assert status == {
        "fhvhv_tripdata_2019-02": ("ok", 4), "fhvhv_tripdata_2019-03": ("missing", None),
        "fhvhv_tripdata_2019-04": ("missing", None), "fhvhv_tripdata_2019-05": ("failed", None),
        "fhvhv_tripdata_2019-06": ("ok", 0), "fhvhv_tripdata_2019-07": ("failed", None),
        "fhvhv_tripdata_2019-08": ("ok", 3)}
    legacy = spark.read.parquet(os.path.join(out, "fhvhv_tripdata_2019-02"))
    assert dict(legacy.dtypes)["wav_match_flag"] == "int"  # own schema kept
    # a later failure of the same month leaves the earlier output intact
    with open(os.path.join(drifted, "fhvhv_tripdata_2019-08.parquet"), "wb") as f:
        f.write(b"truncated")
    again = {r.file_name: r.status for r in etl.etl_per_file(spark, drifted, out, months[-1:]).collect()}
    assert again == {"fhvhv_tripdata_2019-08": "failed"}
    assert spark.read.parquet(os.path.join(out, "fhvhv_tripdata_2019-08")).count() == 3


def test_resume_redoes_only_unfinished_months(spark, work, drifted):
    out = os.path.join(work, "out")
    report_path = os.path.join(work, "report")
    months = ["2019-02", "2019-08", "2019-09"]
    first = etl.etl_per_file(spark, drifted, out, months[:2])
    first.filter(F.col("file_name") == "fhvhv_tripdata_2019-02").write.parquet(report_path)
    got = {r.file_name: (r.status, r.rows_written, r.redone)
           for r in etl.etl_per_file_resume(spark, drifted, out, months, report_path).collect()}
    assert got == {"fhvhv_tripdata_2019-02": ("ok", 4, False),
                   "fhvhv_tripdata_2019-08": ("ok", 3, True),
                   "fhvhv_tripdata_2019-09": ("ok", 1, True)}
    again = etl.etl_per_file_resume(spark, drifted, out, months, report_path)
    assert again.filter("redone").count() == 0
    assert spark.read.parquet(os.path.join(out, "fhvhv_tripdata_2019-08")).count() == 3


def _partitioned_rows(spark, out):
    df = spark.read.parquet(out)
    return Counter(tuple(r) for r in df.select("hvfhs_license_num", "pickup_datetime").collect())


def test_partitioned_append_and_replace(spark, work, drifted):
    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    schema = scan(spark, pattern, union_by_name=True).schema
    out = os.path.join(work, "out")
    etl.etl_partitioned(spark, pattern, out, schema=schema)
    full = _partitioned_rows(spark, out)
    assert sum(full.values()) == 8
    names = [n for _, _, ns in os.walk(out) for n in ns if not n.startswith((".", "_"))]
    assert all(n.startswith("fhvhv_tripdata_") for n in names)
    assert os.path.isdir(os.path.join(out, "year=__HIVE_DEFAULT_PARTITION__"))
    # rebuild without the September file, then append it twice
    out2 = os.path.join(work, "out2")
    files = [f.path for f in fs.glob(spark, pattern) if not f.name.endswith("2019-09.parquet")]
    etl.etl_partitioned(spark, files, out2, schema=schema)
    sep = os.path.join(drifted, "fhvhv_tripdata_2019-09.parquet")
    for _ in range(2):
        layout.append_month(spark, sep, out2)
    assert _partitioned_rows(spark, out2) == full
    # replacing the August file's partitions twice changes nothing
    aug = [os.path.join(drifted, "fhvhv_tripdata_2019-08.parquet")]
    for _ in range(2):
        layout.replace_partitions(spark, aug, out2)
    # August rows fall in 2019-08, 2019-09 and the NULL partition: those hold
    # exactly August's rows now; February and March keep theirs.
    t0, late = expected_unified()[0][2], expected_unified()[3][2]
    assert _partitioned_rows(spark, out2) == Counter({
        ("Uber", t0): 2, ("Unknown", late): 1, ("Unknown", NEW_ROWS[0][2]): 1,
        ("Unknown", NEW_ROWS[1][2]): 1, ("Juno", None): 1})


def test_reconcile_and_compact(spark, work, drifted):
    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    rows = scan(spark, pattern, union_by_name=True)
    out = os.path.join(work, "out")
    df = etl.partitioned_trips(rows)
    from lakeload.operators import sinks
    sinks.write(df.repartition(6), out, partition_by=["year", "month"])
    schema = rows.schema
    before = Counter(tuple(r) for r in etl.read_partitioned(spark, out, schema).collect())
    catalog.register_partitioned(spark, "compacted_trips", out, df.schema, ["year", "month"])
    report = layout.compact_partitions(spark, "compacted_trips", target_bytes=1 << 20).collect()
    after = Counter(tuple(r) for r in spark.table("compacted_trips").collect())
    assert before == after
    assert all(r.files == 1 for r in report)
    check = layout.reconcile_partition_counts(rows, out, schema).collect()
    assert all(r.matched for r in check) and sum(r.input_rows for r in check) == 8


def test_stream_load_survives_restarts(spark, work, drifted):
    landing, sink, ckpt = (os.path.join(work, n) for n in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    counts, counts_ckpt = os.path.join(work, "counts"), os.path.join(work, "counts_ckpt")
    names = sorted(os.listdir(drifted))
    for wave in (names[:1], names[1:], []):
        for n in wave:
            fs.copy(spark, os.path.join(drifted, n), os.path.join(landing, n))
        incremental.stream_etl(spark, landing, sink, ckpt, trigger_once=True).awaitTermination()
        incremental.stream_license_counts(spark, landing, counts, counts_ckpt,
                                          trigger_once=True).awaitTermination()
    schema = scan(spark, os.path.join(drifted, "*.parquet"), union_by_name=True).schema
    loaded = Counter(tuple(r) for r in incremental.read_sink(spark, sink, schema).collect())
    assert loaded == _decoded(expected_unified())
    raw = Counter(r[0] for r in expected_unified())
    assert {r.hvfhs_license_num: r.rows for r in spark.read.parquet(counts).collect()} == dict(raw)


def test_partition_file_sizes_match_the_tree(spark, work, drifted):
    pattern = os.path.join(drifted, "fhvhv_tripdata_*.parquet")
    schema = scan(spark, pattern, union_by_name=True).schema
    out = os.path.join(work, "out")
    etl.etl_partitioned(spark, pattern, out, schema=schema)
    tree = Counter()
    for d, _, names in os.walk(out):
        for n in names:
            if n.endswith(".parquet") and not n.startswith("."):
                y = d.split("year=")[1].split("/")[0]
                m = d.split("month=")[1]
                key = (None if y.startswith("__") else int(y), None if m.startswith("__") else int(m))
                tree[key] += os.path.getsize(os.path.join(d, n))
    got = {(r.year, r.month): r.bytes for r in layout.partition_file_sizes(spark, out).collect()}
    assert got == dict(tree)
