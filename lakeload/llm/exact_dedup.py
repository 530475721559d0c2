"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by the
SHA-256 digest of the normalised text. New documents are reduced to one row
per digest, anti-joined with the index, and what is left is appended. As both
sides are bucketed alike, the join merges sorted buckets without moving the
index, however large it has grown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import SPACE, id_key, keep_rows, stored
from lakeload.session import work_folder


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each run of white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """Table ``name`` of the digests seen so far, stored in ``path``.

    ``buckets`` is fixed when the table is created; the default is the
    session's number of shuffle partitions, which suits the cluster's size.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if spark.catalog.tableExists(name):
            described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
            self.buckets = int(described["Num Buckets"])
        else:
            self._append(spark.createDataFrame([], "digest binary, first_id long"))

    def _append(self, rows: DataFrame) -> None:
        (rows.write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.name))

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add documents to the index and say which of them are new texts.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the document
        that stays for this text: the one in the index, or else the smallest id
        among the new ones), ``group_size`` (rows of ``docs`` with this text),
        ``kept`` and ``text_sha256``.

        Empty texts and NULL texts are equal to each other. Rows that repeat an
        id with the same text are one document: all say ``kept`` if it stays.
        Rows without an id never stand for others that have one. Adding the same
        documents again changes nothing. An empty input gives an empty result.
        """
        rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                  F.unhex(text_digest(F.col(text_col))).alias("digest")), "digests")
        # Rows are counted per digest in each task first: many copies cost no more than two.
        texts = (rows.groupBy("digest").agg(F.min("doc_id").alias("new_id"), F.count("*").alias("group_size")))
        texts = stored(texts, "texts")
        seen = self.table()
        fresh = (texts.select("digest", F.col("new_id").alias("first_id")).repartition(self.buckets, "digest")
                 .join(seen.hint("merge"), "digest", "left_anti"))
        self._append(fresh)
        known = stored(texts.repartition(self.buckets, "digest").join(self.table().hint("merge"), "digest")
                       .select("digest", F.col("first_id").alias("keep_id"), "group_size"), "known")
        # Both sides of this join are shuffled for it alone, so that Spark can split a digest with many rows.
        return rows.join(known, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def temporary_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own in the shared work folder, for a set of documents on its own."""
    path = work_folder(spark, "digest-index")
    return DigestIndex(spark, "digests_" + path.rsplit("-", 1)[1], path)


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not in ``index`` yet, one for each text, with all their columns."""
    kept = index.add(docs, id_col, text_col).filter("kept")
    kept = kept.select(id_key(F.col("doc_id")).alias("id"), F.col("text_sha256").alias("digest"))
    return keep_rows(docs, {"id": id_key(F.col(id_col)), "digest": text_digest(F.col(text_col))}, kept)
