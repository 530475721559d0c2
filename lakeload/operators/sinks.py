"""Parquet sinks with control over layout, names, codecs and file sizes.

Spark writes every output into a fresh hidden staging folder beside the
target. Only after its job has committed are the files published into the
target, under the requested names and with the requested overwrite mode. A
failed job therefore never touches the target. Publishing is a set of
renames: cheap on HDFS and local disks, a copy per file on object stores, so
staging is skipped when Spark's own names and modes suffice.

Modes:

* ``overwrite``            – the target holds exactly this write's files;
* ``append``               – files are added, nothing is removed;
* ``overwrite_partitions`` – each partition folder this write produced is
  replaced; all other folders stay;
* ``overwrite_files``      – files are moved in under their names, replacing
  same-name files; all other files stay;
* ``overwrite_template``   – every file whose name matches the ``filename``
  template (anywhere below the target) is replaced by this write's files;
  other files stay. Rewriting one source's output this way is idempotent;
* ``error``                – fail if the target exists.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators import sizing
from lakeload.session import scoped_conf
from lakeload.sources import fs

MODES = ("overwrite", "append", "overwrite_partitions", "overwrite_files", "overwrite_template",
         "error")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Keeping a handful of files open spares a task from sorting its rows by folder, which spills to disk when they are many.
_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class WrittenFile:
    path: str
    folder: str  # path relative to the target, "" for the top level
    name: str
    size: int


def _writer(df: DataFrame, compression: str | None, level: int | None,
            partition_by: list[str] | None, max_records: int | None):
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    if level is not None:
        codec = (compression or "zstd").lower()
        w = w.option(f"parquet.compression.codec.{codec}.level", str(level))
    if max_records:
        w = w.option("maxRecordsPerFile", str(max_records))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def staged_files(spark, staging: str) -> list[WrittenFile]:
    out = []
    root = fs.qualify(spark, staging).rstrip("/")
    top = fs.list_dir(spark, staging)
    if not any(e.is_dir for e in top):
        # unpartitioned output: one listing call, no job
        return [WrittenFile(e.path, "", e.name, e.size) for e in top
                if not e.name.startswith(("_", "."))]
    for path, size in fs.list_tree(spark, staging):
        if path.startswith("file:///") and not root.startswith("file:///"):
            path = "file:/" + path[len("file:///"):]
        rel = path[len(root) + 1:] if path.startswith(root + "/") else fs.base_name(path)
        folder = rel.rsplit("/", 1)[0] if "/" in rel else ""
        out.append(WrittenFile(path, folder, fs.base_name(path), size))
    return out


def _suffix(name: str) -> str:
    m = re.search(r"(\.[A-Za-z0-9]+)*\.parquet$", name)
    return ".parquet" if m else ""


def _template_regex(template: str) -> re.Pattern:
    pre, _, post = template.partition("{i}")
    return re.compile(re.escape(pre) + r"(\d+)" + re.escape(post) + r"(\.parquet)?$")


def publish(
    spark,
    staging: str,
    target: str,
    mode: str,
    filename: str | None = None,
    staged: list[WrittenFile] | None = None,
) -> list[WrittenFile]:
    """Move staged files into ``target`` according to ``mode``.

    ``filename`` is a template such as ``part_{i}``: ``{i}`` counts from 0 in
    each folder (after files already there when appending) and ``.parquet`` is
    added unless present. ``staged`` names the files if not all of them count.
    """
    staged = staged_files(spark, staging) if staged is None else staged
    by_folder: dict[str, list[WrittenFile]] = defaultdict(list)
    for f in staged:
        by_folder[f.folder].append(f)
    target = target.rstrip("/")
    moves: list[tuple[str, str]] = []
    published: list[WrittenFile] = []
    existing_cache: dict[str, list[fs.FileInfo]] = {}

    def existing(folder: str) -> list[fs.FileInfo]:
        if folder not in existing_cache:
            existing_cache[folder] = [
                e for e in fs.list_dir(spark, fs.join(target, folder) if folder else target)
                if not e.is_dir
            ]
        return existing_cache[folder]

    for folder, files in sorted(by_folder.items()):
        files = sorted(files, key=lambda f: f.name)
        start = 0
        if filename and mode == "append":
            rx = _template_regex(filename)
            used = [int(m.group(1)) for e in existing(folder) if (m := rx.match(e.name))]
            start = max(used) + 1 if used else 0
        for i, f in enumerate(files):
            if filename:
                name = filename.replace("{i}", str(start + i))
                if not name.endswith(".parquet"):
                    name += _suffix(f.name) or ".parquet"
            else:
                name = f.name
            dst_dir = fs.join(target, folder) if folder else target
            moves.append((f.path, fs.join(dst_dir, name)))
            published.append(WrittenFile(fs.join(dst_dir, name), folder, name, f.size))

    old: list[str] = []
    if mode == "overwrite_template":
        if not filename:
            raise ValueError("mode overwrite_template needs a filename template")
        rx = _template_regex(filename)
        old = [e.path for e in fs.list_files(spark, target) if rx.match(e.name)]
    elif mode == "overwrite":
        old = fs.dataset_entries(spark, target)
    elif mode == "overwrite_partitions":
        old = [fs.join(target, folder) for folder in by_folder if folder]
        old = [path for path in old if fs.exists(spark, path)]
        if "" in by_folder:
            old += [e.path for e in existing("")]
    elif mode == "overwrite_files":
        names = {dst for _, dst in moves}
        for folder in by_folder:
            for e in existing(folder):
                if fs.join(fs.join(target, folder) if folder else target, e.name) in names or e.path in names:
                    old.append(e.path)
    elif mode == "error":
        if fs.exists(spark, target) and fs.list_dir(spark, target):
            raise FileExistsError(f"target {target} already exists")
    fs.mkdirs(spark, target)
    fs.replace(spark, target, old, moves)
    fs.delete(spark, staging)
    return published


def write_near_size(df: DataFrame, staging: str, target_bytes: int, compression: str | None, level: int | None,
                    partition_by: list[str] | None) -> list[WrittenFile]:
    """Write ``df`` into folders that begin with ``staging``, in files near a size; see :mod:`lakeload.operators.sizing`."""
    spark = df.sparkSession
    max_records, df = sizing.first_guess(df, target_bytes)
    _writer(df, compression, level, partition_by, max_records).parquet(staging)
    first = {f.path: f for f in staged_files(spark, staging)}
    inside = T.StructType([f for f in df.schema.fields if f.name not in (partition_by or [])])
    rows = spark.read.schema(inside).option("recursiveFileLookup", "true").parquet(staging)
    files = [f._replace(group=first[f.path].folder) for f in sizing.sized_files(rows)]
    fitted = sizing.fit_sizes(spark, files, target_bytes, inside, staging,
                              lambda again, folder: _writer(again, compression, level, [sizing.NEW_FILE], None).parquet(folder))
    if not fitted:  # no rows: one of the empty files keeps the schema
        return list(first.values())[:1]
    # New files of different folders may have the same name.
    return [first.get(f.path) or WrittenFile(f.path, f.group, f"part-{i:05d}-{fs.base_name(f.path)}", f.size) for i, f in enumerate(sorted(fitted, key=lambda f: f.path))]


def write(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    compression: str | None = None,
    level: int | None = None,
    filename: str | None = None,
    single_file: bool = False,
    target_file_bytes: int | None = None,
    files_per_partition: int | None = None,
) -> list[WrittenFile] | None:
    """Write ``df`` as Parquet under ``path``.

    * ``partition_by``: Hive-style ``k=v`` folders keyed on row values;
    * ``compression``/``level``: codec and level, e.g. ``"zstd"``, ``6``;
    * ``filename``: name files from a template with a per-folder counter;
    * ``single_file``: exactly one file at ``path`` (one task writes it all,
      so use it only where one file is the point);
    * ``target_file_bytes``: files of at most 1.25 times this size, and in each
      folder at most one of less than half of it;
    * ``files_per_partition=1``: one file per partition folder (shuffles
      rows by the partition keys).

    Whatever replaces earlier output is written beside it first: a job that
    fails, or fails to publish its files, leaves the earlier output as it was. If
    the driver dies while it publishes, the next write to ``path`` completes that first.
    Returns the published files when the write was staged, else None.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    fs.finish_replacement(spark, path)
    if single_file:
        if fs.is_dir(spark, path):
            raise IsADirectoryError(f"{path} is a folder; a single-file target must be a file")
        staging = fs.staging_dir(path)
        _writer(df.repartition(1), compression, level, None, None).parquet(staging)
        parts = [f for f in fs.list_files(spark, staging) if f.name.endswith(".parquet")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one staged file, found {len(parts)}")
        if fs.exists(spark, path):
            if not path.endswith(".parquet"):
                raise FileExistsError(f"{path} exists and is not a Parquet file")
        fs.replace(spark, path, [path] if fs.exists(spark, path) else [], [(parts[0].path, path)])
        fs.delete(spark, staging)
        return [WrittenFile(path, "", fs.base_name(path), parts[0].size)]
    if fs.exists(spark, path) and not fs.is_dir(spark, path):
        raise NotADirectoryError(f"{path} is a file; the target must be a folder")

    if files_per_partition == 1 and partition_by:
        df = df.repartition(*[F.col(c) for c in partition_by])

    staged = filename is not None or target_file_bytes or mode not in ("append", "error")
    # Input clustered by month reaches few partitions per task.
    with scoped_conf(spark, _UNSORTED if partition_by else {}):
        if not staged:
            w = _writer(df, compression, level, partition_by, None)
            w.mode("append" if mode == "append" else "errorifexists").parquet(path)
            return None
        staging = fs.staging_dir(path)
        if target_file_bytes:
            files = write_near_size(df, staging, target_file_bytes, compression, level, partition_by)
            published = publish(spark, staging, path, mode, filename, files)
            fs.delete_many(spark, [e.path for e in fs.list_dir(spark, fs.parent(path)) if e.name.startswith(fs.base_name(staging))])
            return published
        _writer(df, compression, level, partition_by, None).parquet(staging)
    return publish(spark, staging, path, mode, filename)


def write_per_key(
    df: DataFrame,
    directory: str,
    key: str | Column,
    template: str,
    *,
    compression: str | None = None,
    level: int | None = None,
    mode: str = "overwrite",
    drop: tuple[str, ...] | list[str] = (),
) -> list[WrittenFile]:
    """Write exactly one file per value of ``key``, named by ``template``.

    ``template`` holds ``{key}``, e.g. ``trips_{key}.parquet``. The key is
    not stored in the rows. A NULL key is named ``__HIVE_DEFAULT_PARTITION__``
    and other values keep Spark's path escaping. Rows are shuffled by key so
    that one task writes each file. ``drop`` names columns to leave out of the
    files once the key is computed (such as the column the key came from).
    """
    spark = df.sparkSession
    fs.finish_replacement(spark, directory)
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("lakeload_file_key", k.cast("string"))
    if drop:
        keyed = keyed.drop(*drop)
    staging = fs.staging_dir(directory)
    with scoped_conf(spark, _UNSORTED):  # after the shuffle, a task has the rows of few keys
        _writer(keyed.repartition("lakeload_file_key"), compression, level, ["lakeload_file_key"], None).parquet(staging)
    staged = staged_files(spark, staging)
    moves = []
    out = []
    seen = set()
    for f in staged:
        value = f.folder.split("=", 1)[1] if "=" in f.folder else f.folder
        if value in seen:
            raise RuntimeError(f"key {value!r} produced more than one file")
        seen.add(value)
        name = template.replace("{key}", value)
        dst = fs.join(directory, name)
        moves.append((f.path, dst))
        out.append(WrittenFile(dst, "", name, f.size))
    old: list[str] = []
    if mode == "overwrite":
        old = fs.dataset_entries(spark, directory)
    elif mode == "overwrite_files":
        old = [dst for _, dst in moves if fs.exists(spark, dst)]
    fs.mkdirs(spark, directory)
    fs.replace(spark, directory, old, moves)
    fs.delete(spark, staging)
    return out
