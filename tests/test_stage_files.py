"""Staging files between stores: bytes, statuses, attempts and what a later run moves."""

import os

import pytest
from lakeload.plans.stage_files import monthly_files, stage_files
from lakeload.sources import footers
from lakeload.sources.stores import Stores
from tests.helpers import NEW, NEW_ROWS, write_file

MONTHS = ["2019-02", "2019-03", "2019-04", "2019-05"]


def _name(month):
    return f"fhvhv_tripdata_{month}.parquet"


def _content(path):
    with open(path, "rb") as f:
        return f.read()


@pytest.fixture()
def source(spark, work):
    folder = os.path.join(work, "source")
    for i, m in enumerate(MONTHS):
        if m != "2019-03":
            write_file(spark, NEW_ROWS[:i], NEW, os.path.join(folder, _name(m)))
    return folder


def test_later_run_moves_only_what_changed(spark, work, source):
    target, files = os.path.join(work, "target"), monthly_files(spark, source, count=4)

    def run(n):
        report = stage_files(files, target, os.path.join(work, f"log{n}"), pause=0, only_changed=True)
        return {r.file_name[-15:-8]: (r.action, r.bytes_moved > 0, r.rows) for r in report.collect()}

    assert run(1) == {"2019-02": ("copied", True, 0), "2019-03": ("missing", False, None), "2019-04": ("copied", True, 2), "2019-05": ("copied", True, 3)}
    write_file(spark, NEW_ROWS[:1], NEW, os.path.join(source, _name("2019-03")))
    path = os.path.join(target, _name("2019-04"))
    half = _content(path)[:200]
    with open(path, "wb") as f:
        f.write(half)
    # Same size as before, yet another version: one byte of the file's magic number differs in the old copy.
    path = os.path.join(target, _name("2019-05"))
    other = b"X" + _content(path)[1:]
    with open(path, "wb") as f:
        f.write(other)
    os.utime(path, (0, 0))
    assert run(2) == {"2019-02": ("kept", False, 0), "2019-03": ("copied", True, 1), "2019-04": ("replaced", True, 2), "2019-05": ("replaced", True, 3)}
    assert {v[0] for v in run(3).values()} == {"kept"}


def test_target_that_refuses_keeps_its_file(spark, work, source):
    target = os.path.join(work, "target")
    os.makedirs(os.path.join(target, _name("2019-04")))  # a folder is in the way
    report = stage_files(monthly_files(spark, source, count=3), target, os.path.join(work, "log"), attempts=1)
    got = {r.file_name[-15:-8]: r.status for r in report.collect()}
    assert got == {"2019-02": "copied", "2019-03": "size_unknown", "2019-04": "upload_failed"}
    assert os.path.isdir(os.path.join(target, _name("2019-04")))


def test_tasks_get_the_clusters_store_settings(spark, monkeypatch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    made_up = {"access.key": "key-for-test", "secret.key": "secret-for-test", "endpoint": "http://127.0.0.1:1", "path.style.access": "true",
               "endpoint.region": "here", "bucket.mine.endpoint.region": "there"}
    for k, v in made_up.items():
        conf.set(f"fs.s3a.{k}", v)
    try:
        filesystem, path = Stores.of(spark).filesystem("s3a://mine/trips/a.parquet")
        options = str(filesystem.__reduce__())
        assert path == "mine/trips/a.parquet" and all(made_up[k] in options for k in ("access.key", "secret.key", "endpoint")) and "there" in options
        # A task that reads a footer fails at this endpoint, where nothing listens, and not for want of settings.
        error = footers.read_footers(spark, ["s3a://mine/trips/a.parquet"]).first().error
        assert "127.0.0.1" in error or "connect" in error.lower()
    finally:
        for k in made_up:
            conf.unset(f"fs.s3a.{k}")
