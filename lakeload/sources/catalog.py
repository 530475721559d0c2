"""Names for data: stored views over file sets, typed targets, SQL.

A *stored view* is a query kept as text in the catalog, so every session can
use it by name. It names a file pattern, not files: each query lists the files
anew and sees those that have landed since. As files may disagree on types, the
text has one branch for each stretch of files, in name order, that share a
layout. A *source table* is such a view with declared columns.

A *target table* is an unmanaged catalog table ``USING parquet`` at a
location; inserts append files there by column position.
"""

from __future__ import annotations

from itertools import groupby, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators import sinks
from lakeload.sources import fs
from lakeload.sources.scan import FileSet, NoFilesMatched, file_set, unified_schema
from lakeload.sources.schema import SchemaConflict

#: Types that Parquet files may have where a wider one is declared.
_READABLE = {("int", "bigint"), ("float", "double")}


def _name(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _reads(layout: T.StructType, file: T.StructType) -> bool:
    """Whether a file can be read with the columns of ``layout`` without losing any."""
    have = {f.name.lower(): f.dataType.simpleString() for f in layout.fields}
    return all((t := have.get(f.name.lower())) and (t == (own := f.dataType.simpleString()) or (own, t) in _READABLE) for f in file.fields)


def layouts(files: FileSet) -> list[tuple[str, T.StructType]]:
    """Stretches of files with one layout, in name order: each one's lowest name, cut short, and columns.

    A later file belongs to the stretch in which its name falls, so a file after
    the last one is expected to have the newest layout.
    """
    named = sorted((fs.base_name(path), path, group.schema) for group in files.groups for path in group.files)
    found: list[tuple[str, T.StructType]] = []
    before = ""
    for name, same in groupby(named, key=lambda f: f[0]):
        schemas = [schema for _, _, schema in same]
        if not found or not all(_reads(found[-1][1], s) for s in schemas):
            if not all(_reads(schemas[0], s) for s in schemas):
                raise SchemaConflict(f"files named {name} have different layouts")
            common = next(i for i, (a, b) in enumerate(zip_longest(before, name)) if a != b)
            found.append((name[:common + 1], schemas[0]))
        before = name
    return found


def _column(field: T.StructField, layout: T.StructType, timestamp_digits: int | None) -> str:
    source = next((f for f in layout.fields if f.name.lower() == field.name.lower()), None)
    kind = field.dataType.simpleString()
    value = "NULL" if source is None else _name(source.name)
    if source is None or source.dataType != field.dataType:
        value = f"CAST({value} AS {kind})"
    if source is not None and timestamp_digits is not None and timestamp_digits < 6 and kind.startswith("timestamp"):
        value = f"{value} - make_dt_interval(0, 0, 0, extract(SECOND FROM {value}) % {10 ** -timestamp_digits:.{timestamp_digits}f})"
    return f"{value} AS {_name(field.name)}"


def files_sql(spark: SparkSession, pattern: str, schema: T.StructType | None = None, timestamp_digits: int | None = None) -> str:
    """A query for the rows of all files that match ``pattern`` when it runs.

    Columns are those of ``schema``, or else the files' own, unified by name.
    The files that exist now show which layouts there are; at least one must. A
    file that lands later with another type than its stretch makes queries fail
    rather than return wrong values: then define the view again. The number of
    branches grows with changes of layout, not with files.
    """
    pattern = fs.expand_ranges(pattern)
    files = file_set(spark, pattern)
    if files.unreadable:
        raise OSError(f"unreadable Parquet files in {pattern}: {', '.join(sorted(files.unreadable))}")
    if not files.groups:
        raise NoFilesMatched(f"no readable Parquet file in {pattern}")
    target, found = schema or unified_schema(files), layouts(files)
    where = fs.join(fs.qualify(spark, fs.parent(pattern)), fs.base_name(pattern))
    starts = [None, *(start for start, _ in found[1:]), None]
    branches = []
    for i, (_, layout) in enumerate(found):
        only = "" if len(found) == 1 else f" WITH (pathGlobFilter = {_text(fs.names_glob(starts[i], starts[i + 1], fs.fixed_part(pattern)))})"
        columns = ", ".join(_column(f, layout, timestamp_digits) for f in target.fields)
        branches.append(f"SELECT {columns} FROM parquet.{_name(where)}{only}")
    return "\nUNION ALL\n".join(branches)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store ``query`` in the catalog as view ``name``, in place of an earlier view of that name."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS\n{query}")
    return spark.table(name)


def register_source(
    spark: SparkSession,
    name: str,
    pattern: str,
    schema: T.StructType,
    timestamp_digits: int | None = None,
) -> DataFrame:
    """Bind ``name`` to the files matching ``pattern`` under ``schema``, without copying them."""
    return define_view(spark, name, files_sql(spark, pattern, schema, timestamp_digits))


def register_target(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Declare an unmanaged Parquet table ``name`` at ``location``.

    An earlier declaration of that name is replaced. A managed table is not:
    dropping it would delete its rows.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table and holds data of its own")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION {_text(location)}")


def register_partitioned(spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Declare table ``name`` over a layout of ``key=value`` folders at ``location``, with the partitions there are now.

    ``schema`` includes the ``partition_by`` columns. Queries by name read each
    partition from where the catalog says, so it can be exchanged in one step.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table and holds data of its own")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    keys = ", ".join(map(_name, partition_by))
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet PARTITIONED BY ({keys}) LOCATION {_text(location)}")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def move_partition(spark: SparkSession, name: str, values: dict[str, object], location: str) -> None:
    """Let queries read a partition of table ``name`` from another folder from now on."""
    spec = ", ".join(f"{_name(k)} = {'NULL' if v is None else _text(str(v))}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {_text(location)}")


def insert_into(df: DataFrame, name: str, *, target_file_bytes: int | None = None) -> None:
    """Append ``df`` to table ``name`` by column position.

    With ``target_file_bytes`` the files come out near that size. That needs an
    unpartitioned table at a location of its own.
    """
    spark = df.sparkSession
    if not target_file_bytes:
        df.write.insertInto(name)
        return
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
    columns = spark.table(name).schema.fields
    if location is None or any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is no unpartitioned table with a location")
    if len(columns) != len(df.columns):
        raise ValueError(f"{name} has {len(columns)} columns, not {len(df.columns)}")
    placed = df.toDF(*(c.name for c in columns)).select(*(F.col(_name(c.name)).cast(c.dataType) for c in columns))
    sinks.write(placed, location.data_type, mode="append", target_file_bytes=target_file_bytes)
    spark.catalog.refreshTable(name)


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame bound to its name.

    The names are dropped again afterwards; the returned DataFrame keeps its
    resolved plan.
    """
    try:
        for n, f in frames.items():
            f.createOrReplaceTempView(n)
        return spark.sql(text)
    finally:
        for n in frames:
            spark.catalog.dropTempView(n)
