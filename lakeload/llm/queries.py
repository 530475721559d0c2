"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on the whole table
``<data_dir>/documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``);
those that learn also read ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import exact_dedup, language_id, line_dedup, mixing, packing, quality_model, quality_rules, simhash, token_counts
from lakeload.llm.common import documents, fold
from lakeload.sources import fs

WORD_BPE, PIECE_BPE = "word_bpe_49k.json", "piece_bpe_32k.model"


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(fs.join(data_dir, "labels.parquet"))


def tokenizer_file(name: str = WORD_BPE) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash."""
    return simhash.near_copies(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, against an index that starts empty."""
    return exact_dedup.temporary_index(spark).add(documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return mixing.mixing_plan(documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules.judge(documents(spark, data_dir), labels(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.pieces(documents(spark, data_dir), tokenizer_file()))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    model = quality_model.fit(docs, labels(spark, data_dir))
    return quality_model.judge(docs.select("doc_id", "text", "source", "lang"), model).select("doc_id", "score", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat, or nearly repeat, an earlier line of any document."""
    return line_dedup.repeated_lines(documents(spark, data_dir))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, to plan budgets and find those that exceed a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file(PIECE_BPE))
