"""Near-duplicate documents by SimHash fingerprints.

Texts are near copies when their 64-bit fingerprints differ in few bits. To
find such pairs without comparing all of them, a fingerprint is cut into 21
short segments and mapped to the number of 1 bits in each. Every differing
bit changes one count by one, so the Manhattan distance of two count vectors
is a lower bound of the bit distance. A range join over the grid of count
vectors finds the candidates, and their bits are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeload.llm.common import id_key, keep_rows, stored
from lakeload.llm.components import connected_components

#: Bits in each segment, 64 in all. Short segments keep chance meetings in the
#: grid rare among many millions of fingerprints.
SEGMENTS = (4, *(3,) * 20)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Letters A-Z count as lower case; words are split at ASCII white space. Each
    bit is 1 if it is set in over half of the XXH64 hashes of the text's
    shingles of ``shingle`` words, repeats included. A text of fewer words is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(starts[:n].tolist(), last.tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):  # a very long text needs no more memory than this many shingles
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, **more: Column) -> DataFrame:
    """``doc_id``, ``fp``, the fingerprint of the whole text, and the columns in ``more``, of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), of(F.col(text_col).cast("binary")).alias("fp"),
                       *(c.alias(name) for name, c in more.items()))


def _with_cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint beside the grid cell of its count vector and the cells one step away.

    Two vectors share one of these cells exactly if their Manhattan distance is
    2 or less. Counts take 3 bits each, shifted by one so that a step down from
    zero stays within them.
    """
    home = F.lit(0).cast("long")
    for i, bits in enumerate(SEGMENTS):
        ones = F.bit_count(F.shiftright("fp", sum(SEGMENTS[:i])).bitwiseAND(F.lit(2**bits - 1)))
        home = home + F.shiftleft((ones + 1).cast("long"), 3 * i)
    steps = [0, *(s << 3 * i for i in range(len(SEGMENTS)) for s in (1, -1))]
    return (prints.select("fp", home.alias("home"))
            .select("fp", F.explode(F.array(*(F.col("home") + F.lit(s).cast("long") for s in steps))).alias("cell")))


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between the distinct fingerprints ``fp`` that differ in ``max_distance`` bits (0 to 2) or fewer.

    Not every such pair is returned, but enough of them to connect all that are
    connected. Fingerprints that share a grid cell with another one are the
    candidates. Their exact comparison must not pair up all members of a large
    group of near copies, so it is a join around common neighbours: each
    candidate is set beside the 64 values one bit away, where at most 65
    fingerprints can meet, and is linked to one that it meets there if their
    bits differ in no more than ``max_distance`` places.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    near = (_with_cells(prints).withColumn("n", F.count("*").over(W.partitionBy("cell")))
            .filter("n > 1").select("fp").distinct())
    flips = (F.lit(x).cast("long") for x in (0, *(1 << i for i in range(63)), -(1 << 63)))
    met = (near.select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(x) for x in flips))).alias("middle"))
           .groupBy("middle").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1))
    hub = F.when(F.array_contains("fps", F.col("middle")), F.col("middle")).otherwise(F.array_min("fps"))
    return (met.select(hub.alias("a"), F.explode("fps").alias("b"))
            .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group all documents whose fingerprints are linked by ``max_distance`` differing bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Texts that are NULL, empty or only white space have fingerprint zero and are
    linked like any other. Repeated rows share a group. An id of NULL is never
    a group's smallest unless the group has no other. Empty in, empty out.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # From here on one row stands for all documents with the same fingerprint.
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "fingerprint-classes")
    found = stored(links(classes, max_distance), "links")
    by_id = (found.join(classes.select(F.col("fp").alias("a"), F.col("smallest").alias("x")), "a")
             .join(classes.select(F.col("fp").alias("b"), F.col("smallest").alias("y")), "b").select("x", "y"))
    roots = connected_components(by_id)
    groups = stored(classes.join(roots, classes.smallest == roots.node, "left")
                    .select("fp", F.coalesce("component", "smallest").alias("component_id")), "groups")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies, the one with the smallest id, with all its columns.

    Groups depend on the texts alone: rows without an id, or with the same id,
    stay beside each other if their texts are no near copies. A row without an
    id stands for its group only if no other row of the group has one.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    prints = stored(fingerprints(docs, id_col, text_col, shingle, digest=digest), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
    classes = stored(prints.groupBy("fp").agg(first.alias("first")), "fingerprint-classes")
    roots = connected_components(stored(links(classes, max_distance), "links"))
    kept = (classes.join(roots, classes.fp == roots.node, "left").groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first"))
            .select(id_key(F.col("first.doc_id")).alias("id"), "first.digest"))
    return keep_rows(docs, {"id": id_key(F.col(id_col)), "digest": digest}, kept)
