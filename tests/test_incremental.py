"""Running aggregates and loads touch only what changed."""

import os
from collections import Counter

import pytest

from lakeload.sources import fs
from lakeload.streaming import incremental
from tests.helpers import NEW, NEW_ROWS, drifted_folder, expected_unified, write_file


def _files(root):
    return {os.path.relpath(os.path.join(d, n), root) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet") and not n.startswith(".")}


@pytest.fixture()
def landing(spark, work):
    return drifted_folder(spark, os.path.join(work, "landing"))


def test_hours_of_other_months_stay(spark, work, landing):
    result, ckpt = os.path.join(work, "result"), os.path.join(work, "ckpt")

    def run():
        incremental.stream_trips_per_hour(spark, landing, result, ckpt, trigger_once=True).awaitTermination()
        return Counter({(r.company, r.window_start): r.trips for r in incremental.read_result(spark, result).collect()})

    def hours(rows):
        names = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
        return Counter((names.get(r[0], "Unknown"), r[2].replace(minute=0, second=0, microsecond=0)) for r in rows if r[2])

    assert run() == hours(expected_unified())
    before = _files(result)
    write_file(spark, NEW_ROWS[1:], NEW, os.path.join(landing, "fhvhv_tripdata_2019-10.parquet"))  # a late trip of September
    assert run() == hours(expected_unified() + NEW_ROWS[1:])
    gone = before - _files(result)
    assert {os.path.dirname(f) for f in gone} == {"lakeload_month=2019-09"} and len(before) == 4
    after = _files(result)
    run()
    assert _files(result) == after


def test_rows_per_file_and_batches_of_their_own(spark, work, landing, monkeypatch):
    result, sink = os.path.join(work, "result"), os.path.join(work, "sink")
    monkeypatch.setattr(fs, "list_files", None)  # walks a folder with all that is below it

    def run():
        incremental.stream_rows_per_file(spark, landing, result, os.path.join(work, "c1"), trigger_once=True).awaitTermination()
        incremental.stream_etl(spark, landing, sink, os.path.join(work, "c2"), trigger_once=True).awaitTermination()
        assert incremental.read_sink(spark, sink).count() == sum(r.rows for r in incremental.read_result(spark, result).collect())
        return {r.file_name[-15:-8]: r.rows for r in incremental.read_result(spark, result).collect()}

    assert run() == {"2019-02": 4, "2019-08": 3, "2019-09": 1}
    before = _files(sink)
    monkeypatch.undo()
    write_file(spark, NEW_ROWS, NEW, os.path.join(landing, "fhvhv_tripdata_2019-10.parquet"))
    monkeypatch.setattr(fs, "list_files", None)
    assert run() == {"2019-02": 4, "2019-08": 3, "2019-09": 1, "2019-10": 3}
    assert before < _files(sink)
