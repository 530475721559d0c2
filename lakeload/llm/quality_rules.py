"""Quality rules whose cutoffs keep a promise about good documents.

Simple counts say how unusual a text looks. How unusual it may be before it is
rejected is not guessed: labelled good documents, held out for this purpose,
show how many of them each possible cutoff would reject. A cutoff is only used
if an exact binomial test proves that it rejects few good documents, for each
stratum (language) on its own and corrected for the number of tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeload.llm.common import SPACE, WORD, stored

WINDOW = 8
REST = 1 << 30
#: The highest value that each measure takes in ordinary prose.
ORDINARY = {"symbols": 0.02, "capitals": 0.1, "dup_lines": 0.1, "repeats": 0.05}
#: Cutoffs to choose from, in multiples of the ordinary values, strictest first.
CUTOFFS = (1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)


def _hash_windows(rows: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``, a hash of each run of 8 words, by joining hashes of 1, 2 and 4 words.

    Every step is a column of its own, so that it is computed once for each row.
    """
    rows = rows.withColumn("_h1", F.transform(words, lambda w: F.xxhash64(w)))
    for n in (1, 2, 4):
        rows = rows.withColumn(f"_h{2 * n}", F.zip_with(f"_h{n}", F.slice(f"_h{n}", n + 1, REST), lambda a, b: F.xxhash64(a, b)))
    return rows.withColumn(out, F.slice("_h8", F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by counts of what it holds, whole texts throughout.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters
    of ``#*$%&|<>``); ``n_capitals``; ``n_lines`` (lines with a word) and
    ``n_dup_lines`` (those equal to an earlier one); ``n_repeat_words`` (words in
    runs of 8 that occur twice or more in the text, the first run included).
    A NULL text has none of these.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [f"`{c}`" for c in docs.columns if c != text_col]
    rows = docs.select(
        *others, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    rows = _hash_windows(rows, "_words", "_runs").select(
        *others, "word_chars", "n_symbols", "n_capitals", "_runs", F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    # Few texts repeat a run of words; only theirs are sorted, so that equal runs meet.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.zip_with("_sorted", F.slice("_sorted", 2, REST), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    rows = rows.withColumn("_starts", starts)
    covered = F.zip_with("_starts", F.slice("_starts", 2, REST), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x)
    return (rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
            .drop("_runs", "_sorted", "_starts"))


def oddness() -> Column:
    """How far a text is beyond ordinary prose: the largest of its measures, each as a multiple of its ordinary value."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    shares = {"symbols": F.col("n_symbols") / words, "capitals": F.col("n_capitals") / chars,
              "dup_lines": F.col("n_dup_lines") / lines, "repeats": F.col("n_repeat_words") / words}
    return F.greatest(*(shares[k] / F.lit(v) for k, v in ORDINARY.items()))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact; 1 where ``k`` is not below the mean, as no test needs it there."""
    from math import log, log1p

    odds = log(p) - log1p(-p)
    start = F.struct((n * F.lit(log1p(-p))).alias("term"), (n * F.lit(log1p(-p))).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j) + F.lit(odds)
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(F.aggregate(steps, start, add)["total"]))


def safe_cutoffs(good: DataFrame, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of each stratum.

    ``good`` has ``stratum`` and ``oddness`` of good documents that served no
    other purpose. A cutoff passes if, were it to reject over ``max_loss`` of all
    good documents, so few rejections among these would have a probability below
    ``error`` over the number of tests (strata times cutoffs). All statements then
    hold at once with probability ``1 - error``. A stratum with too few labels to
    prove anything has no row. Returns ``stratum`` and ``cutoff``.
    """
    tested = good.groupBy("stratum").agg(
        F.count("*").alias("n"), *(F.count(F.when(F.col("oddness") > c, 1)).alias(f"c{i}") for i, c in enumerate(CUTOFFS)))
    tested = tested.withColumn("strata", F.count("*").over(W.partitionBy()))
    tests = tested.select("stratum", "n", "strata", F.explode(F.array(*(
        F.struct(F.lit(c).alias("cutoff"), F.col(f"c{i}").alias("k")) for i, c in enumerate(CUTOFFS)))).alias("t"))
    proven = binomial_tail(F.col("t.k"), F.col("n"), max_loss) <= F.lit(error) / (F.col("strata") * len(CUTOFFS))
    return tests.filter(proven).groupBy("stratum").agg(F.min("t.cutoff").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, max_loss: float = 0.02, error: float = 0.05,
          id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Keep or reject every document.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents. Returns the
    counts of :func:`text_counts` for each input row with ``doc_id``,
    ``base_failed`` (under 20 words, or over 30% of the words in repeated runs),
    ``oddness``, ``cutoff`` (NULL if none is proven for the stratum) and
    ``kept``: neither ``base_failed`` nor beyond the cutoff.

    NULL and empty texts fail. NULL is a stratum of its own. Labels of unknown
    documents are ignored; repeated rows count once each. Empty in, empty out.
    """
    counts = stored(text_counts(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(stratum_col).alias("stratum"),
                                            F.col(text_col).alias("text")))
                    .withColumn("oddness", oddness())
                    .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))),
                    "counts")
    good = counts.filter("not base_failed").join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = stored(safe_cutoffs(good, max_loss, error), "cutoffs").withColumnRenamed("stratum", "name")
    return (counts.join(cutoffs, counts.stratum.eqNullSafe(cutoffs.name), "left").drop("name")
            .withColumn("kept", ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("oddness") <= F.col("cutoff")))))
