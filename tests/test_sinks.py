import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeload.operators import sinks
from lakeload.sources import fs


def _files(root):
    out = []
    for d, _, names in os.walk(root):
        out += [os.path.relpath(os.path.join(d, n), root) for n in names
                if not n.startswith((".", "_"))]
    return sorted(out)


@pytest.fixture()
def keyed(spark):
    return spark.range(0, 300).select(
        (F.col("id") % 3).alias("k"), F.when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 2)
        .alias("p"), F.col("id"), F.repeat(F.lit("x"), 20).alias("pad"))


def test_filename_pattern_counts_per_folder(spark, work, keyed):
    out = os.path.join(work, "t")
    sinks.write(keyed.repartition(3), out, partition_by=["k"], filename="trips_{i}")
    files = _files(out)
    for k in range(3):
        mine = [f for f in files if f.startswith(f"k={k}/")]
        assert mine == sorted(f"k={k}/trips_{i}.parquet" for i in range(len(mine)))
    assert spark.read.parquet(out).count() == 300


def test_overwrite_partitions_and_files_keep_the_rest(spark, work, keyed):
    out = os.path.join(work, "t")
    sinks.write(keyed, out, partition_by=["k"], filename="f_{i}", files_per_partition=1)
    sinks.write(keyed.filter("k = 0").limit(5), out, mode="overwrite_partitions",
                partition_by=["k"], filename="f_{i}")
    df = spark.read.parquet(out)
    assert df.filter("k = 0").count() == 5 and df.filter("k <> 0").count() == 200
    with open(os.path.join(out, "k=1", "unrelated.parquet.txt"), "w") as f:
        f.write("keep me")
    sinks.write(keyed.filter("k = 1").limit(7), out, mode="overwrite_files",
                partition_by=["k"], filename="f_{i}", files_per_partition=1)
    assert os.path.exists(os.path.join(out, "k=1", "unrelated.parquet.txt"))
    assert spark.read.parquet(os.path.join(out, "k=1", "f_0.parquet")).count() == 7


def test_failed_write_leaves_target(spark, work, keyed):
    out = os.path.join(work, "t")
    sinks.write(keyed, out)
    bad = keyed.select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        sinks.write(bad, out)
    assert spark.read.parquet(out).count() == 300


def test_single_file_and_compression(spark, work, keyed):
    target = os.path.join(work, "one.parquet")
    sinks.write(keyed, target, single_file=True, compression="zstd", level=6)
    sinks.write(keyed.limit(10), target, single_file=True, compression="zstd", level=6)
    assert os.path.isfile(target)
    meta = pq.ParquetFile(target).metadata
    assert meta.num_rows == 10
    codecs = {meta.row_group(0).column(i).compression for i in range(meta.num_columns)}
    assert codecs == {"ZSTD"}
    with pytest.raises(IsADirectoryError):
        sinks.write(keyed, work, single_file=True)


def test_one_file_per_key(spark, work, keyed):
    out = os.path.join(work, "per_key")
    written = sinks.write_per_key(keyed.repartition(5), out, F.col("p"), "part_{key}.parquet")
    names = sorted(w.name for w in written)
    assert names == ["part_0.parquet", "part_1.parquet", "part___HIVE_DEFAULT_PARTITION__.parquet"]
    assert _files(out) == names
    df = spark.read.parquet(out)
    assert df.columns == ["k", "p", "id", "pad"] and df.count() == 300  # no key column added


def test_rows_are_not_sorted_for_a_file_per_key(spark, work, monkeypatch):
    writer, settings = sinks._writer, []

    def watched(*args):
        settings.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return writer(*args)

    monkeypatch.setattr(sinks, "_writer", watched)
    rows = spark.range(2000).withColumn("key", F.col("id") % 200)  # more keys in a task than files that stay open
    written = sinks.write_per_key(rows, os.path.join(work, "keys"), "key", "{key}.parquet")
    assert len(written) == 200 and int(settings[0]) > 1
    found = spark.read.parquet(os.path.join(work, "keys")).groupBy(F.col("_metadata.file_name").alias("file"), "key").count().collect()
    assert {(r.file, r["count"]) for r in found} == {(f"{k}.parquet", 10) for k in range(200)}
    assert all(r.file == f"{r.key}.parquet" for r in found)


def test_size_rolled_files_stay_near_target(spark, work):
    df = spark.range(0, 60000).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("h"), (F.col("id") * 1.5).alias("v"))
    out = os.path.join(work, "rolled")
    target = 256 * 1024
    sinks.write(df.repartition(2), out, target_file_bytes=target)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in _files(out)]
    assert spark.read.parquet(out).count() == 60000
    assert max(sizes) <= 1.25 * target
    writers = len({f.split("-")[1] for f in _files(out)})
    assert sum(1 for s in sizes if s < 0.5 * target) <= writers
    assert len(sizes) >= 4


def test_staging_names_are_hidden():
    d = fs.staging_dir("/data/out")
    assert fs.base_name(d).startswith(".out-staging-") and fs.parent(d) == "/data"


def test_failed_publishing_restores_the_earlier_output(spark, work, monkeypatch):
    out = os.path.join(work, "kept")
    sinks.write(spark.range(300), out)
    with open(os.path.join(out, "_notes.txt"), "w") as f:
        f.write("not part of the dataset")
    rename_many, calls = fs.rename_many, []

    def breaks_halfway(spark, moves, threads=16):
        calls.append(moves)
        if len(calls) == 2:  # the new files, after the old ones were moved aside
            rename_many(spark, moves[:1], threads)
            raise OSError("store is gone")
        rename_many(spark, moves, threads)

    monkeypatch.setattr(fs, "rename_many", breaks_halfway)
    with pytest.raises(OSError):
        sinks.write(spark.range(5).repartition(3), out)
    assert spark.read.parquet(out).count() == 300 and os.path.exists(os.path.join(out, "_notes.txt"))
    monkeypatch.undo()
    sinks.write(spark.range(5), out)
    assert spark.read.parquet(out).count() == 5 and os.path.exists(os.path.join(out, "_notes.txt"))


def test_failed_job_leaves_the_earlier_output(spark, work):
    out = os.path.join(work, "before")
    sinks.write(spark.range(300), out)
    with pytest.raises(Exception, match="broken row"):
        sinks.write(spark.range(9).selectExpr("if(id = 7, raise_error('broken row'), id) AS id"), out)
    assert spark.read.parquet(out).count() == 300
