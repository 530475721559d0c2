"""Drop lines that repeat, or nearly repeat, a line seen elsewhere.

Distinct lines get MinHash signatures over their 8-byte shingles. Lines that
agree on a band of the signature are candidates, the exact Jaccard similarity
of their shingle sets decides, and a distributed union-find joins all linked
lines. Candidates that one comparison for each band leaves apart are joined on
their rarest shingles. Of each group, the first line by document and position stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import WORD, stored
from lakeload.llm.components import connected_components
from lakeload.session import work_folder

SHINGLE = 8
#: At similarity 0.8, eight bands of four values miss one pair in seventy.
BANDS, ROWS = 8, 4


def _starts(line: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.octet_length(line) - SHINGLE + 1, F.lit(1)))


def _shingle(line: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(line, start, F.lit(SHINGLE)))


def _as_bytes(lines: DataFrame) -> DataFrame:
    """Lines as bytes, converted once for each line and not once for each of its shingles."""
    return lines.select("id", F.col("line").cast("binary").alias("line"))


def signatures(lines: DataFrame) -> DataFrame:
    """``id`` and the signature ``m0, m1, ...`` of each ``line``.

    Hashes are spread evenly, so the smallest value after flipping a fixed
    pattern of bits is a random shingle, and another one for each pattern that
    differs in its first bits.
    """
    masks = [(i << 59) + i * 0x9E3779B97F4A7 for i in range(BANDS * ROWS)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    # Four shingles share a row, which leaves a quarter of the rows to group. At the end of a line the last one repeats.
    last = F.greatest(F.octet_length("line") - SHINGLE + 1, F.lit(1))
    rows = _as_bytes(lines).select("id", "line", last.alias("last")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(4))).alias("start"))
    hashed = rows.select("id", *(_shingle(F.col("line"), F.least(F.col("start") + i, "last")).alias(f"h{i}") for i in range(4)))
    return hashed.groupBy("id").agg(*(
        F.min(F.least(*(F.col(f"h{i}").bitwiseXOR(F.lit(m).cast("long")) for i in range(4)))).alias(f"m{n}") for n, m in enumerate(masks)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``id`` and ``line``, one row for each different line, in a table that is bucketed by ``id``.

    The id is a 64-bit hash. The buckets are those of the shuffle that finds the
    distinct lines, and later steps group and join by id without moving any text.
    Should two lines ever share a hash, one of them is not compared with others.
    """
    spark, path = lines.sparkSession, work_folder(lines.sparkSession, "distinct-lines")
    name = "lines_" + path.rsplit("-", 1)[1]
    (lines.groupBy(F.xxhash64("line").alias("id")).agg(F.any_value("line").alias("line"))
     .write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").option("path", path).saveAsTable(name))
    return spark.table(name)


def _shingles(line: Column) -> Column:
    return F.array_distinct(F.transform(_starts(line), lambda i: _shingle(line, i)))


def _links(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (ids ``a``, ``b``) of lines that are similar enough, as ``x``, ``y``: structs of ``id`` and MD5 ``digest``."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    texts = ends.join(_as_bytes(lines), "id").groupBy("a", "b").agg(F.collect_list(F.struct("id", "line")).alias("both"))
    # Arrays of one element name the shingle sets and counts, so that each is computed once for a pair.
    sets = F.array(F.transform("both.line", _shingles))
    sizes = F.transform(sets, lambda s: F.struct(F.size(F.array_intersect(s[0], s[1])).alias("shared"), (F.size(s[0]) + F.size(s[1])).alias("sum")))
    alike = F.exists(sizes, lambda n: n["shared"] >= similarity * (n["sum"] - n["shared"]))
    return texts.filter(alike).select(*(
        F.struct(F.col("both")[i]["id"].alias("id"), F.unhex(F.md5(F.col("both")[i]["line"])).alias("digest")).alias(name) for i, name in enumerate("xy")))


def close_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ids in different groups that may have at least this Jaccard similarity.

    ``lines`` has ``id``, ``line`` and ``group``. No similar pair is missed. All
    shingles have one order: first those of a single group, then rare before
    common. What two lines share starts at the first shingle they have in
    common, so its place in a line bounds how long a similar partner can be.
    Lines meet at a shingle only within these bounds. Lines that share a
    template and differ elsewhere have it at the end of the order, too late
    to meet there.
    """
    shingles = stored(lines.select("id", "group", F.explode(_shingles(F.col("line").cast("binary"))).alias("h")), "line-shingles")
    common = (shingles.groupBy("h").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
              .filter("low < high").select("h", "n"))
    ordered = (shingles.join(common, "h", "left").groupBy("id", "group")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "h"))).alias("order")))
    size = F.col("size")
    # The small number is for rounding.
    longest = F.floor((size - F.col("pos")) * ((1 + similarity) / similarity) + 1e-6) - size
    places = stored(ordered.select("id", "group", F.size("order").alias("size"), F.posexplode("order").alias("pos", "at"))
                    .filter("at.n > 0").select("id", "group", "size", "at.h", longest.alias("longest"))
                    .filter(F.col("longest") >= similarity * size - 1e-6), "line-places-in-order")

    def step(n: Column) -> Column:
        """Lengths in steps of a twentieth, for an equality join."""
        return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.05))).cast("int")

    shorter = places.filter("longest >= size").select("h", step(size).alias("step"), *(F.col(c).alias(f"{c}_b") for c in ("id", "group", "size", "longest")))
    least = F.greatest(F.ceil(similarity * size - 1e-6), F.lit(1))
    longer = places.select("h", "id", "group", "size", "longest", F.explode(F.sequence(step(least), step(F.least("size", "longest")))).alias("step"))
    return (longer.join(shorter, ["h", "step"])
            .filter("group != group_b and size_b <= size and size_b <= longest and size <= longest_b")
            .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct())


def similar_lines(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links between ``lines`` (``id``, ``line``) with at least this Jaccard similarity, as pairs ``a``, ``b`` of their MD5 digests.

    Not every such pair is returned, but enough of them to connect all that are
    connected by pairs that agree on a band. In every band, each line is first
    compared with one of those it agrees with, which joins large groups of near
    copies at little cost. Lines that agree on a band and are still in different
    groups then meet through their rarest shingles.
    """
    # Keys hash the band's number too, so that bands never meet.
    bands = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)]
    signed = stored(signatures(lines).select("id", F.array(*bands).alias("keys")), "line-bands")
    keys = signed.select("id", F.explode("keys").alias("key"))
    # Low and high ids take turns as the one to compare with.
    hubs = stored(keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
                  .select("key", F.when(F.col("key") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("hub")), "line-hubs")
    met = stored(keys.join(hubs, "key").filter("id != hub"), "line-meetings")
    pairs = stored(met.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), "line-pairs")
    links = stored(_links(pairs, lines, similarity), "line-links")

    groups = connected_components(links.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    grouped = stored(met.join(groups, met.id == groups.node, "left").select("key", "id", F.coalesce("component", "id").alias("group")), "line-groups")
    apart = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    unsettled = stored(grouped.join(apart, "key", "left_semi").select("id", "group").distinct(), "unsettled-lines")
    more = stored(close_pairs(unsettled.join(lines, "id"), similarity), "close-line-pairs")
    return links.union(_links(more, lines, similarity)).select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier line of any document.

    Returns ``doc_id``, ``n_lines`` (lines with a word) and ``dropped``, the
    positions from 0 of the lines to drop, in order. Lines without a word are
    never dropped. Lines shorter than a shingle only match equal lines. NULL and
    empty texts have no lines. Rows that repeat an id count as one document: a
    line that stays does so in each of them. Empty in, empty out.
    """
    lines = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode_outer(F.split(text_col, "\n")).alias("pos", "line"))
    with_word = F.col("line").rlike(WORD)
    places = stored(lines.select("doc_id", "pos", F.when(with_word, F.unhex(F.md5("line"))).alias("digest")), "line-places")
    compared = distinct_lines(lines.filter(with_word & (F.octet_length("line") >= SHINGLE)).select("line"))
    groups = connected_components(similar_lines(compared, similarity)).withColumnRenamed("node", "digest")
    grouped = stored(places.join(groups, "digest", "left").select("doc_id", "pos", F.coalesce("component", "digest").alias("group")), "grouped-lines")
    first = stored(grouped.filter("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("group", "first"), "first-lines")
    drop = F.col("first").isNotNull() & ~F.struct("doc_id", "pos").eqNullSafe(F.col("first"))
    return (grouped.join(first, "group", "left").groupBy("doc_id")
            .agg(F.count("group").alias("n_lines"), F.sort_array(F.collect_set(F.when(drop, F.col("pos")))).alias("dropped")))


def drop_lines(text: Column, dropped: Column) -> Column:
    """A text without the lines at these positions."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i)), "\n")
