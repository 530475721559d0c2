"""Output files near a target size, judged by the sizes that were really written.

How many bytes a row takes is only known once it is encoded, and differs between
files. So rows are written first, with a guess from the input's size, and files
that come out too large or too small are written again. Their own sizes then say
where to cut, for each of them on its own.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import scoped_conf
from lakeload.sources import fs

#: Of the target size: the most a file may have, the least all but one file of a group may have, and the most that is planned for a file.
LARGEST, SMALLEST, PLANNED = 1.25, 0.5, 1.12
PASSES = 8
#: Small files share a task up to this many bytes, as a task of its own costs more than such a file.
TASK_BYTES = 16 << 20
#: The column by which ``write`` partitions new files.
NEW_FILE = "lakeload_new_file"
_TASK = "lakeload_task"


class SizedFile(NamedTuple):
    group: Hashable  # files of one group may be merged
    path: str
    size: int
    rows: int


def sized_files(df: DataFrame, *group: str) -> list[SizedFile]:
    """The files behind a scan that hold rows, with their sizes. Reads no column but those that name the ``group``."""
    found = df.groupBy(*group, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("rows")).collect()
    return [SizedFile(tuple(r)[:len(group)], unquote(r["path"]), r["size"], r["rows"]) for r in found]


def first_guess(df: DataFrame, target_bytes: int) -> tuple[int | None, DataFrame]:
    """Rows per file if ``df`` takes as much room as the files it reads, and ``df`` in just enough partitions.

    None if it reads no files. The size comes from the store's listing, the number of rows from a count.
    """
    paths = [unquote(p) for p in df.inputFiles()]
    if not paths:
        return None, df
    size = df.sparkSession.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0] or 0
    files = max(1, math.ceil(size / target_bytes))
    rows = max(1, math.ceil(df.count() / max(1, size) * target_bytes))
    return rows, df.coalesce(files)  # narrows without a shuffle, and never widens


def misfits(files: list[SizedFile], target_bytes: int) -> dict[Hashable, list[SizedFile]]:
    """By group, the files that are too large, and those that are too small if there are several."""
    odd: dict[Hashable, list[SizedFile]] = defaultdict(list)
    small: dict[Hashable, list[SizedFile]] = defaultdict(list)
    for f in files:
        if f.size > LARGEST * target_bytes and f.rows > 1:
            odd[f.group].append(f)
        elif f.size < SMALLEST * target_bytes:
            small[f.group].append(f)
    for group, some in small.items():
        if len(some) > 1:
            odd[group] += some
    return dict(odd)


def fit_sizes(spark: SparkSession, files: list[SizedFile], target_bytes: int, schema: T.StructType, staging: str,
              write: Callable[[DataFrame, str], None], whole_groups: bool = False) -> list[SizedFile]:
    """Write misfits again until none is left; returns the files that hold the rows now, earlier or new.

    ``schema`` has the columns within the files. New files go to folders that begin
    with ``staging``, each written by ``write(rows, folder)``, partitioned by
    ``NEW_FILE``; no file is removed. One task writes a whole file, or several small ones.
    ``whole_groups`` writes all files of a group again if one is a misfit. Merged
    files often take less room than their parts, which may need another pass.
    """
    parallelism = spark.sparkContext.defaultParallelism
    # Otherwise every small file is listed by a task of its own.
    listing = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * parallelism)}
    for step in range(PASSES):
        again = misfits(files, target_bytes)
        if whole_groups:
            again = {group: some for group, some in _by_group(files).items() if group in again}
        if not again:
            break
        plan, new, groups = [], 0, list(again)
        for number, group in enumerate(groups):
            total = sum(f.size for f in again[group])
            count, before = math.ceil(total / (PLANNED * target_bytes)), 0
            for f in sorted(again[group], key=lambda f: f.path):
                plan.append((f.path, number, before / total * count, f.size / f.rows / total * count, count, new))
                before += f.size
            new += count
        # One row for each file to write again; a row's place among all bytes of its group says which new file it goes to.
        cuts = spark.createDataFrame(plan, "path string, number int, start double, step double, count int, first int")
        with scoped_conf(spark, listing):
            rows = spark.read.schema(schema).parquet(*(p[0] for p in plan))
        rows = rows.select(F.struct(*(F.col(f"`{c}`") for c in schema.names)).alias("row"), F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"),
                           F.col("_metadata.row_index").alias("at")).join(F.broadcast(cuts), "path")
        part = F.least(F.floor(F.col("start") + F.col("at") * F.col("step")), F.col("count") - 1)
        folder = f"{staging}-{step}"
        tasks = min(new, max(2 * parallelism, math.ceil(sum(f.size for some in again.values() for f in some) / TASK_BYTES)))
        task = F.floor((F.col("first") + part) * (tasks / new)).cast("int")
        dealt = rows.select("row.*", F.concat_ws("-", "number", part).alias(NEW_FILE), task.alias(_TASK)).repartitionById(tasks, _TASK).drop(_TASK)
        write(dealt, folder)
        gone = {p[0] for p in plan}
        with scoped_conf(spark, listing):
            written = sized_files(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder))
        files = [f for f in files if f.path not in gone] + [
            f._replace(group=groups[int(fs.base_name(fs.parent(f.path)).split("=")[1].split("-")[0])]) for f in written]
    return files


def _by_group(files: list[SizedFile]) -> dict[Hashable, list[SizedFile]]:
    found: dict[Hashable, list[SizedFile]] = defaultdict(list)
    for f in files:
        found[f.group].append(f)
    return dict(found)
