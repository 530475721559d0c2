"""Turn raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept: drop
documents of poor quality, drop exact copies, keep one document of each group
of near copies, mix the sources by weight, and pack the tokens into sequences.
Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import exact_dedup, mixing, packing, quality_model, queries, simhash
from lakeload.llm.common import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality_model.fit(docs, queries.labels(spark, data_dir))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *quality_model.COLUMNS)
    return quality_model.judge(rows, model).filter("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, exact_dedup.temporary_index(spark))


def unlike_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs, shingle=3, max_distance=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(packing.pieces(docs, queries.tokenizer_file(), keep_ids=True))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", unlike_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; every result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
