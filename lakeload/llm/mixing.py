"""Mix the documents of several sources towards target weights.

A source's repetition rate is its target share of all words over the words it
has. Each document is taken floor(rate) times, and once more with a
probability equal to the fraction. The draw hashes the document's id with a
seed, so every run and every retried task draws alike. Chance could leave a
small source far from its target, so each source takes, of several seeds, the
one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeload.llm.common import WORD, stored, unit_hash

WEIGHTS = (5.0, 2.0, 1.0)
MAX_RATE = 3.0
#: Draws to choose from for each source.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Target and repetition rate of every source from ``source`` and ``source_size``, one row each.

    Sources take the ``weights`` in turn, ordered by the code points of their
    names with NULL last. All sizes together are shared out by weight. A target
    stops at ``max_rate`` times its source's size; what is left over goes to the
    others by weight, again and again until no target is above its limit.

    Sorted by limit over weight, the sources that stop at their limit come
    first, so running sums find the final share in one pass. These windows
    hold one row per source, never documents.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = W.partitionBy()
    shares = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_rate)))
              .withColumn("stopped", F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("limit"))
              .withColumn("sharing", F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(whole))
              .withColumn("unit", (F.col("total") - F.col("stopped")) / F.col("sharing"))
              .withColumn("at_limit", F.col("limit") <= F.col("unit") * F.col("weight"))
              .withColumn("n", F.row_number().over(order))
              .withColumn("unit", F.min_by("unit", F.when(~F.col("at_limit"), F.col("n"))).over(whole)))
    target = F.when(F.col("at_limit"), F.col("limit")).otherwise(F.col("unit") * F.col("weight"))
    return (shares.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))


def copies(rate: Column, doc_id: Column, seed: int | Column) -> Column:
    """How often a document is taken: floor(rate), plus 1 with the probability of the fraction."""
    return (F.floor(rate) + F.when(unit_hash(doc_id, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix should take from the source),
    ``copies`` and ``taken`` (``size`` times ``copies``). NULL is a source of
    its own. NULL and empty texts have size 0; a source without any words is
    not taken. Repeated rows of one id are drawn alike. Empty in, empty out.
    """
    sizes, targets = _sizes_and_targets(docs, weights, max_rate, seed, id_col, text_col, source_col)
    return (sizes.join(targets, sizes.source.eqNullSafe(targets.name))
            .withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as :func:`mixing_plan` takes it, columns unchanged."""
    _, targets = _sizes_and_targets(docs, weights, max_rate, seed, id_col, text_col, source_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(source_col).alias("source"), F.col(id_col).cast("long").alias("doc_id"))
    return (rows.join(targets, rows.source.eqNullSafe(targets.name))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("rate"), F.col("doc_id"), F.col("seed")).cast("int"))))
            .select("row.*"))


def _sizes_and_targets(docs: DataFrame, weights, max_rate, seed, id_col, text_col, source_col) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``source`` and ``size`` of each row; and by ``name`` of the source, its target, rate and best seed.

    Both are written out: whole texts are read once, and Spark knows the size of
    the second table when it plans the join with the documents.
    """
    sizes = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(per_source, weights, max_rate), "targets").withColumnRenamed("source", "name")
    seeds = range(seed, seed + SEEDS)
    drawn = (sizes.join(targets, sizes.source.eqNullSafe(targets.name)).groupBy("name", "source_size", "target", "rate")
             .agg(*(F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), s)).alias(f"taken_{s}") for s in seeds)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in seeds)))
    return sizes, stored(drawn.select("name", "source_size", "target", "rate", nearest["seed"].alias("seed")), "seeds")
