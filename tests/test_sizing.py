"""Files near a target size, although rows differ in width from file to file; compaction under the eyes of readers."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeload.operators import sinks, sizing
from lakeload.plans import layout
from lakeload.sources import catalog

TARGET = 64 * 1024


def _rows(spark, start, n, width):
    """Rows that hardly compress, of this many characters."""
    text = F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(width // 64)))
    return spark.range(start, start + n).select("id", text.alias("text"), (F.col("id") % 3).alias("k"))


def _sizes(folder):
    found = defaultdict(list)
    for d, _, names in os.walk(folder):
        found[d] += [os.path.getsize(os.path.join(d, n)) for n in names if n.endswith(".parquet") and not n.startswith(".")]
    return [sizes for sizes in found.values() if sizes]


def _fit(sizes):
    return max(sizes) <= 1.25 * TARGET and sum(s < 0.5 * TARGET for s in sizes) <= 1


@pytest.mark.parametrize("partition_by", [None, ["k"]])
def test_first_files_may_differ_from_the_rest(spark, work, partition_by):
    source, out = os.path.join(work, "in put%"), os.path.join(work, "out")
    for i, (n, width) in enumerate([(4000, 64), (4000, 64), (600, 1024), (600, 1024), (1, 64)]):
        sinks.write(_rows(spark, i * 10_000, n, width).coalesce(1), os.path.join(source, f"{i}.parquet"), single_file=True)
    rows = spark.read.parquet(source)
    sinks.write(rows, out, target_file_bytes=TARGET, partition_by=partition_by)
    assert all(map(_fit, _sizes(out))) and sum(map(len, _sizes(out))) >= 15
    back = spark.read.parquet(out).select("id", "text", F.col("k").cast("long"))
    assert back.count() == rows.count() == 9201 and back.exceptAll(rows).count() == 0
    assert [n for n in os.listdir(work) if n.startswith(".")] == []
    sinks.write(rows.limit(0), out, target_file_bytes=TARGET)
    assert spark.read.parquet(out).count() == 0


def test_sized_insert_appends_by_position(spark, work):
    location = os.path.join(work, "table")
    rows = _rows(spark, 0, 2000, 128)
    catalog.register_target(spark, "sized_target", location, rows.withColumnRenamed("k", "other").schema)
    for _ in range(2):
        catalog.insert_into(rows, "sized_target", target_file_bytes=TARGET)
    assert spark.table("sized_target").columns == ["id", "text", "other"] and spark.table("sized_target").count() == 4000
    assert max(_sizes(location)[0]) <= 1.25 * TARGET
    with pytest.raises(ValueError):
        catalog.insert_into(rows.select("id"), "sized_target", target_file_bytes=TARGET)


def test_readers_see_all_rows_while_partitions_are_compacted(spark, work, monkeypatch):
    out = os.path.join(work, "out")
    rows = _rows(spark, 0, 6000, 128).withColumn("k", F.when(F.col("id") < 4000, 1).when(F.col("id") < 4300, 2))
    one_large = _rows(spark, 9000, 3000, 128).withColumn("k", F.lit(3))
    sinks.write(rows.repartition(20), out, partition_by=["k"])
    sinks.write(one_large.coalesce(1), out, partition_by=["k"], mode="append")
    sinks.write(_rows(spark, 20_000, 400, 128).withColumn("k", F.lit(4)).coalesce(1), out, partition_by=["k"], mode="append")
    catalog.register_partitioned(spark, "watched", out, rows.schema, ["k"])
    reader, seen = spark.newSession(), []
    planned = reader.table("watched")  # a query that is planned before and runs afterwards

    def moves(*args):
        seen.append(reader.table("watched").agg(F.count("*"), F.sum("id")).first())
        catalog.move_partition(*args)
        seen.append(reader.table("watched").agg(F.count("*"), F.sum("id")).first())

    monkeypatch.setattr(layout, "move_partition", moves)
    report = {r.k: r for r in layout.compact_partitions(spark, "watched", TARGET).collect()}
    assert len(seen) == 8 and len(set(seen)) == 1 and seen[0][0] == 9400 == planned.count()
    assert {k: (r.rows, r.files > 1, r.replaced is None) for k, r in report.items()} == {
        1: (4000, True, False), 2: (300, False, False), None: (1700, True, False), 3: (3000, True, False), 4: (400, False, True)}
    sizes = defaultdict(list)
    for r in spark.table("watched").select("k", "_metadata.file_path", "_metadata.file_size").distinct().collect():
        sizes[r.k].append(r.file_size)
    assert all(map(_fit, sizes.values()))
    again = layout.compact_partitions(spark, "watched", TARGET)
    assert again.filter("replaced is not null").count() == 0


def test_small_new_files_share_tasks(spark, work):
    source, tasks = os.path.join(work, "source"), []
    rows = _rows(spark, 0, 12_000, 128)
    sinks.write(rows.repartition(3), source)

    def write(again, folder):
        tasks.append(again.rdd.getNumPartitions())
        again.write.partitionBy(sizing.NEW_FILE).parquet(folder)

    files = sizing.sized_files(spark.read.parquet(source))
    fitted = sizing.fit_sizes(spark, files, 16 * 1024, rows.schema, os.path.join(work, "new"), write)
    assert len(fitted) > 60 and sum(f.rows for f in fitted) == 12_000
    assert max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    back = spark.read.schema(rows.schema).parquet(*(f.path for f in fitted))
    assert back.exceptAll(rows).count() == 0
