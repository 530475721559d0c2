"""Comparing two loads of the same trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.functions.time import month_key
from lakeload.sources.schema import conform


def compare_loads(a: DataFrame, b: DataFrame, timestamp_digits: int | None = None, time_col: str = trips.PICKUP_COLUMN) -> DataFrame:
    """Per month of ``time_col``, the rows that only one of two loads holds.

    ``a`` is first converted by name to the types of ``b``, and its times are cut
    to ``timestamp_digits`` if ``b`` keeps fewer digits. Rows are equal when all
    columns are; NULL equals NULL. ``rows_a`` and ``rows_b`` count rows, repeats
    included; ``only_a`` and ``only_b`` count the copies that one load has beyond
    the other's; ``same`` says that there are none.

    Both loads are counted per distinct row in one aggregation. Repeats are
    combined before the shuffle, and no join is needed.
    """
    sides = conform(a, b.schema, timestamp_digits).withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(2)))
    rows = sides.groupBy(*(f"`{c}`" for c in b.columns)).agg(
        F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == 2).alias("_b"))
    extra = F.col("_a") - F.col("_b")
    return (rows.groupBy(month_key(time_col).alias("pickup_month"))
            .agg(F.sum("_a").alias("rows_a"), F.sum("_b").alias("rows_b"),
                 F.sum(F.greatest(extra, F.lit(0))).alias("only_a"), F.sum(F.greatest(-extra, F.lit(0))).alias("only_b"))
            .withColumn("same", (F.col("only_a") == 0) & (F.col("only_b") == 0)))
