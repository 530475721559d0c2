"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeload.session import work_folder
from lakeload.sources import fs


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with its component's smallest node.

    ``links`` has two columns of one orderable type, a link in each row, in
    any direction and any number of times; links of a node with itself or with
    NULL are ignored. Returns ``node`` and ``component``, one row for each node
    that has a link. An empty graph gives an empty result.

    A distributed union-find in the form of star contraction: each round hangs
    every node below the smallest node in its neighbourhood, first from the
    upper end of the links, then from the lower, until all trees are stars.
    The number of rounds grows with the logarithm of a component's length.
    Links are written to the shared work folder after each round, so a lost
    executor costs one round at most.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), a.isNotNull().alias("l"), b.isNotNull().alias("r"))
             .filter("l and r and high > low").select("high", "low").distinct())
    edges, seen, folder = _write(spark, edges)
    while True:
        ends = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
        lowest, _, side = _write(spark, ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
                                 .filter("root < node"))
        # Nodes above move from a lower neighbour to that neighbour's smallest one.
        moved = (edges.join(lowest, edges.low == lowest.node, "left")
                 .select("high", F.coalesce("root", "low").alias("low")).distinct())
        # A node's lower neighbours all move below the smallest of them.
        top = moved.groupBy("high").agg(F.min("low").alias("root"))
        below = (moved.join(top, "high").filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low")))
        after, now, fresh = _write(spark, top.select("high", F.col("root").alias("low")).union(below).distinct())
        fs.delete(spark, folder)
        fs.delete(spark, side)
        edges, folder = after, fresh
        if now == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now


def _write(spark, df: DataFrame) -> tuple[DataFrame, tuple, str]:
    """The written table, a digest of its rows, and its folder."""
    folder, digest = work_folder(spark, "components"), Observation()
    df.observe(digest, F.count("*").alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("x")).write.parquet(folder)
    found = digest.get
    return spark.read.schema(df.schema).parquet(folder), (found["n"], found["x"]), folder
