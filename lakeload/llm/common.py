"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import work_folder
from lakeload.sources import fs

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(fs.join(data_dir, "documents.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it from there.

    Cuts the lineage in a place that outlives any executor, lets Spark plan
    the next joins with the table's true size, and computes costly columns once.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, of a row: CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def unit_hash(key: Column, seed: int | Column) -> Column:
    """A number in [0, 1) that depends only on ``key`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(key, seed if isinstance(seed, Column) else F.lit(seed)), 11) / F.lit(float(1 << 53))


def keep_rows(docs: DataFrame, key: dict[str, Column], kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``kept``, one for each key, with all their columns.

    ``kept`` holds columns of the names in ``key``, free of NULL. The join deals
    the rows out by key, so dropping repeated rows needs no further shuffle.
    """
    names = list(key)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(v.alias(k) for k, v in key.items()))
    return rows.join(kept.select(*names), names, "left_semi").dropDuplicates(names).select("row.*")


def id_key(column: Column) -> Column:
    """An id to join on: rows without an id count as one document."""
    return F.coalesce(column.cast("long"), F.lit(-(1 << 63)))


def labelled_sample(labels: DataFrame, label: str, per_class: int, seed: int) -> DataFrame:
    """``doc_id`` and 0/1 ``label`` of at most ``per_class`` labelled documents of each class, drawn by a hash."""
    drawn = [labels.filter(F.col(label) == c).select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(c).alias("label")).distinct()
             .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(per_class) for c in (0, 1)]
    return drawn[0].union(drawn[1])
