"""File system access through Hadoop's FileSystem API.

Listing, renaming and deleting go through the same Hadoop file systems Spark
reads and writes (``file:``, ``hdfs:``, ``s3a:``, ``gs:``), with the cluster's
credentials. Only file-level metadata ever reaches the driver.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str  # fully qualified URI
    name: str  # base name
    size: int
    modified_ms: int
    is_dir: bool = False


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(_conf(spark)), p


def _info(status) -> FileInfo:
    p = status.getPath()
    return FileInfo(
        path=p.toString(),
        name=p.getName(),
        size=int(status.getLen()),
        modified_ms=int(status.getModificationTime()),
        is_dir=bool(status.isDirectory()),
    )


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (``/x`` becomes ``file:/x`` locally)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def glob(spark: SparkSession, pattern: str, files_only: bool = True) -> list[FileInfo]:
    """Entries matching a Hadoop glob (``*``, ``?``, ``[..]``, ``{a,b}``), sorted by path.

    Names starting with ``_`` or ``.`` are skipped, as Spark's file sources do.
    """
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    out = [_info(s) for s in statuses]
    out = [f for f in out if not f.name.startswith(("_", "."))]
    if files_only:
        out = [f for f in out if not f.is_dir]
    return sorted(out, key=lambda f: f.path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Direct children of a folder, sorted by name; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((_info(s) for s in fs.listStatus(p)), key=lambda f: f.name)


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """All data files below a folder (recursive), skipping ``_``/``.`` names."""
    out: list[FileInfo] = []
    stack = [path]
    while stack:
        for entry in list_dir(spark, stack.pop()):
            if entry.name.startswith(("_", ".")):
                continue
            if entry.is_dir:
                stack.append(entry.path)
            else:
                out.append(entry)
    return sorted(out, key=lambda f: f.path)


def list_tree(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """``(path, size)`` of every non-empty data file below ``path``.

    Listed by Spark's file index (a distributed listing when there are many
    folders) rather than one call per file, for large output trees.
    Zero-byte files and ``_``/``.`` names are not listed.
    """
    if not exists(spark, path):
        return []
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(path).select("path", "length").collect())  # file-level metadata
    return sorted((r.path, int(r.length)) for r in rows)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating ``dst``'s parent; raises on failure."""
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def rename_many(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 16) -> None:
    """Apply many renames concurrently (object stores copy on rename).

    Target folders are created once each, and one file system handle is
    shared, to keep the calls per file to a minimum.
    """
    if not moves:
        return
    filesystem, _ = _fs(spark, moves[0][1])
    path_cls = _jvm(spark).org.apache.hadoop.fs.Path
    for folder in sorted({parent(dst) for _, dst in moves}):
        filesystem.mkdirs(path_cls(folder))

    def move(m: tuple[str, str]) -> None:
        if not filesystem.rename(path_cls(m[0]), path_cls(m[1])):
            raise OSError(f"could not rename {m[0]} to {m[1]}")

    with ThreadPoolExecutor(max_workers=min(threads, len(moves))) as pool:
        list(pool.map(move, moves))


def delete_many(spark: SparkSession, paths: list[str], threads: int = 16) -> None:
    if not paths:
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(paths))) as pool:
        list(pool.map(lambda p: delete(spark, p), paths))


_DATA_FILE = re.compile(r"\.parquet$|^(part-|_SUCCESS$|_committed_|_started_)")
_PARTITION_DIR = re.compile(r"^[^=/]+=[^/]*$")


def dataset_entries(spark: SparkSession, target: str) -> list[str]:
    """What makes up the dataset in ``target``, to be replaced by a new version.

    These are Parquet data files, Spark's commit markers and ``key=value``
    partition folders. Any other file in the folder is not part of it.
    """
    return [e.path for e in list_dir(spark, target)
            if (e.is_dir and _PARTITION_DIR.match(e.name))
            or (not e.is_dir and _DATA_FILE.search(e.name))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file."""
    filesystem, p = _fs(spark, path)
    out = filesystem.create(p)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    filesystem, p = _fs(spark, path)
    stream = filesystem.open(p)
    text = _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def _plan_of(target: str) -> str:
    """Where the plan of a replacement in ``target`` lies while it is under way."""
    return join(parent(target), f".{base_name(target)}-replacing.json")


def replace(spark: SparkSession, target: str, old: list[str], moves: list[tuple[str, str]]) -> None:
    """Put new files in the place of ``old`` ones, or leave everything as it was.

    The old entries are moved aside first and deleted once all ``moves`` are
    done. If a move fails, the new files that have arrived go back and the old
    ones return. What is to be moved is written down before, so that
    :func:`finish_replacement` can complete the work of a driver that died.
    """
    aside, plan = staging_dir(target, "replaced"), _plan_of(target)
    kept = [(path, join(aside, str(i))) for i, path in enumerate(old)]
    write_text(spark, plan, json.dumps({"folder": aside, "aside": kept, "moves": moves}))
    try:
        rename_many(spark, kept)
        rename_many(spark, moves)
    except Exception:
        rename_many(spark, [(new, source) for source, new in moves if not exists(spark, source) and exists(spark, new)])
        rename_many(spark, [(b, a) for a, b in kept if exists(spark, b)])
        delete(spark, plan)  # not reached if the old files could not return: the next run then completes the work
        delete(spark, aside)
        raise
    delete(spark, plan)
    delete(spark, aside)


def finish_replacement(spark: SparkSession, target: str) -> bool:
    """Complete what an earlier run began to replace in ``target`` when its driver died; returns whether there was anything.

    All new files were complete by then, so the remaining ones are moved in. The
    files that they replace stay in the hidden folder beside the target. Only one
    run at a time may write to a target.
    """
    if not exists(spark, _plan_of(target)):
        return False
    plan = json.loads(read_text(spark, _plan_of(target)))
    rename_many(spark, [(a, b) for a, b in plan["aside"] if exists(spark, a) and not exists(spark, b)])
    rename_many(spark, [(source, new) for source, new in plan["moves"] if exists(spark, source)])
    rename(spark, _plan_of(target), join(plan["folder"], "_done.json"))
    return True


def parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def staging_dir(target: str, label: str = "staging") -> str:
    """A fresh hidden folder beside ``target`` on the same file system.

    Readers of the parent skip hidden names, and renames from here into the
    target stay within one file system.
    """
    return join(parent(target), f".{base_name(target)}-{label}-{uuid.uuid4().hex[:12]}")


_RANGE = re.compile(r"\{(\d+)\.\.(\d+)\}")


def expand_ranges(pattern: str) -> str:
    """Rewrite inclusive numeric ranges ``{a..b}`` into Hadoop alternations.

    Zero padding is kept: ``{01..12}`` becomes ``{01,02,...,12}``. Hadoop's
    glob skips names that do not exist, which is what a range over months
    with gaps needs.
    """

    def repl(m: re.Match) -> str:
        a, b = m.group(1), m.group(2)
        lo, hi = int(a), int(b)
        if lo > hi:
            lo, hi = hi, lo
        width = len(a) if (a.startswith("0") and len(a) > 1) else 0
        return "{" + ",".join(str(v).zfill(width) for v in range(lo, hi + 1)) + "}"

    return _RANGE.sub(repl, pattern)


def fixed_part(pattern: str) -> str:
    """What all file names that match a pattern begin with."""
    return re.split(r"[*?\[{\\]", base_name(pattern))[0]


def names_glob(start: str | None, end: str | None, prefix: str = "") -> str:
    """A glob for the file names from ``start`` up to, but not including, ``end``, by code points.

    None means no bound. All names are known to begin with ``prefix``.
    """
    def one_of(low: int, high: int) -> str:
        return "[" + "-".join(c if c.isalnum() else "\\" + c for c in map(chr, (low, high))) + "]*"

    def plain(text: str) -> str:
        return re.sub(r"([^\w.-])", r"\\\1", text)

    start, end = max(start or prefix, prefix), end if end is None or end > prefix else prefix
    shared = 0 if end is None else next((i for i, (a, b) in enumerate(zip(start, end)) if a != b), min(len(start), len(end)))
    parts = [] if end is not None and end.startswith(start) else [plain(start) + "*"]
    for i in range(len(prefix), len(start)):  # names that leave ``start`` upwards at its i-th character
        top = ord(end[i]) - 1 if end is not None and i == shared else 0xFFFF
        if (end is None or i >= shared) and ord(start[i]) < top:
            parts.append(plain(start[:i]) + one_of(ord(start[i]) + 1, top))
    if end is not None:
        for i in range(max(len(prefix), shared + (shared < len(start))), len(end)):  # names that leave ``end`` downwards
            parts += [plain(end[:i])] * (end[:i] >= start and i > 0) + [plain(end[:i]) + one_of(32, ord(end[i]) - 1)]
    return parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file byte for byte (through Hadoop, on the calling process)."""
    jvm = _jvm(spark)
    sfs, s = _fs(spark, src)
    dfs, d = _fs(spark, dst)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, s, dfs, d, False, True, _conf(spark)):
        raise OSError(f"could not copy {src} to {dst}")
