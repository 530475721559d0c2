"""A synchronised load equals a fresh one, and changes only what it must."""

import os
from collections import Counter

import pytest

from lakeload import trips
from lakeload.operators import sinks
from lakeload.plans import etl, sync
from lakeload.sources import fs
from lakeload.sources.scan import scan
from tests.helpers import LEGACY, LEGACY_ROWS, NEW, NEW_ROWS, drifted_folder, write_file


def _tree(root):
    return {os.path.relpath(os.path.join(d, n), root): os.stat(os.path.join(d, n)).st_ino for d, _, names in os.walk(root) for n in names
            if n.endswith(".parquet") and not n.startswith(".")}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def load(spark, work):
    folder, out = drifted_folder(spark, os.path.join(work, "in")), os.path.join(work, "out")
    pattern = os.path.join(folder, trips.MONTHLY_FILE_GLOB)

    def run():
        return {r.file_name[-15:-8]: r.change for r in sync.sync_partitioned(spark, pattern, out).collect()}

    def fresh():
        return _rows(etl.partitioned_trips(scan(spark, pattern, schema=trips.UNIFIED_TRIP_SCHEMA, file_name_column="source_file")))

    return folder, out, run, fresh


def test_load_follows_its_files(spark, load):
    folder, out, run, fresh = load
    assert run() == {"2019-02": "new", "2019-08": "new", "2019-09": "new"}
    assert _rows(sync.read_synchronised(spark, out)) == fresh()
    before = _tree(out)
    assert run() == {} and _tree(out) == before
    write_file(spark, LEGACY_ROWS[:2] + LEGACY_ROWS[:1], LEGACY, os.path.join(folder, "fhvhv_tripdata_2019-02.parquet"))
    write_file(spark, [], NEW, os.path.join(folder, "fhvhv_tripdata_2019-10.parquet"))
    os.remove(os.path.join(folder, "fhvhv_tripdata_2019-09.parquet"))
    assert run() == {"2019-02": "republished", "2019-10": "new", "2019-09": "withdrawn"}
    assert _rows(sync.read_synchronised(spark, out)) == fresh()
    # The August file's rows were neither moved nor written again, although others share their partitions.
    kept = {path for path in before if "2019-08" in os.path.basename(path)}
    assert len(kept) == 3 and all(_tree(out)[path] == before[path] for path in kept)
    assert run() == {}


def test_failed_sync_leaves_the_load(spark, load):
    folder, out, run, fresh = load
    run()
    want = fresh()
    write_file(spark, NEW_ROWS * 2, NEW, os.path.join(folder, "fhvhv_tripdata_2019-09.parquet"))
    with open(os.path.join(folder, "fhvhv_tripdata_2019-11.parquet"), "wb") as f:
        f.write(b"made-up bad download for the test")
    with pytest.raises(OSError):
        run()
    assert _rows(sync.read_synchronised(spark, out)) == want
    os.remove(os.path.join(folder, "fhvhv_tripdata_2019-11.parquet"))
    assert run() == {"2019-09": "republished"}
    assert _rows(sync.read_synchronised(spark, out)) == fresh()


@pytest.mark.parametrize("call", [1, 2])
def test_next_run_completes_a_replacement_that_was_cut_off(spark, work, monkeypatch, call):
    out = os.path.join(work, "kept")
    sinks.write(spark.range(300).repartition(4), out, filename="part_{i}")
    rename_many, calls = fs.rename_many, []

    def dies(spark, moves, threads=16):
        calls.append(moves)
        rename_many(spark, moves[:2] if len(calls) == call else moves, threads)
        if len(calls) == call:
            raise SystemExit  # nothing catches this, as if the process had ended

    monkeypatch.setattr(fs, "rename_many", dies)
    with pytest.raises(SystemExit):
        sinks.write(spark.range(5).repartition(3), out, filename="part_{i}")
    monkeypatch.undo()
    assert fs.finish_replacement(spark, out) and not fs.finish_replacement(spark, out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(5))
    sinks.write(spark.range(7), out)
    assert spark.read.parquet(out).count() == 7


def test_single_file_returns_if_the_new_one_cannot_take_its_place(spark, work, monkeypatch):
    path = os.path.join(work, "one.parquet")
    sinks.write(spark.range(3), path, single_file=True)
    rename_many, calls = fs.rename_many, []

    def fails_once(spark, moves, threads=16):
        calls.append(moves)
        if len(calls) == 2:
            raise OSError("store is gone")
        rename_many(spark, moves, threads)

    monkeypatch.setattr(fs, "rename_many", fails_once)
    with pytest.raises(OSError):
        sinks.write(spark.range(9), path, single_file=True)
    assert spark.read.parquet(path).count() == 3
