"""Fuzzy line deduplication against a brute-force comparison of all lines."""

import random
import re

from pyspark.sql import functions as F

from lakeload.llm import line_dedup


def shingles(line):
    data = line.encode()
    return {data[i:i + 8] for i in range(max(1, len(data) - 7))}


def brute(docs):
    places = [(i, p, x) for i, t in docs for p, x in enumerate((t or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)]
    root = {x: x for _, _, x in places}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    lines = sorted(root)
    for i, a in enumerate(lines):
        for b in lines[i + 1:]:
            x, y = shingles(a), shingles(b)
            if len(x & y) >= 0.8 * len(x | y):
                root[find(a)] = find(b)
    first = {}
    for i, p, x in sorted(places):
        first.setdefault(find(x), (i, p))
    return {i: [p for j, p, x in places if j == i and first[find(x)] != (i, p)] for i, _ in docs}


def test_lines_match_brute_force(spark):
    """Made-up documents that share exact lines, lightly edited ones, and short, blank and very long ones."""
    rng = random.Random(8)
    shared = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) for _ in range(6)]
    docs = [(0, None), (1, ""), (2, "\n \n"), (3, "ab\nab\n ab"), (4, "é" * 30000), (5, "é" * 30001)]
    for i in range(6, 90):
        lines = []
        for _ in range(4):
            words = rng.choice(shared).split()
            if rng.random() < 0.5:
                words[rng.randrange(60)] = "edit"
            lines.append(" ".join(words) if rng.random() < 0.6 else f"alone {rng.random()} {rng.random()}")
        docs.append((i, "\n".join(lines)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.dropped for r in line_dedup.repeated_lines(table).collect()}
    assert got == brute(docs)
    text = table.withColumn("t", line_dedup.drop_lines(F.col("text"), F.array(F.lit(1)))).filter("doc_id = 3").first().t
    assert text == "ab\n ab"
    assert line_dedup.repeated_lines(table.limit(0)).count() == 0


def test_similar_pairs_in_a_large_family_are_found(spark):
    """Made-up lines that share a template, at similarity 0.6; some also have a partner above 0.8."""
    rng = random.Random(5)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    template, lines = letters(300), []
    for i in range(300):
        own = letters(95)
        lines.append(template + own)
        if i % 10 == 0:
            lines.append(template + own[:55] + letters(40))
    rng.shuffle(lines)
    docs = list(enumerate(lines))
    want = brute(docs)
    assert sum(map(len, want.values())) == 30
    got = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.dropped for r in got.collect()} == want


def test_close_pairs_miss_no_similar_pair_and_few_others_meet(spark):
    """Made-up lines of many lengths around one template."""
    rng = random.Random(6)
    template = "".join(rng.choices("abcdefghij", k=200))
    lines = [template[:rng.randrange(150, 201)] + "".join(rng.choices("klmnopqrst", k=rng.randrange(10, 90))) for _ in range(150)]
    sets = [shingles(x) for x in lines]
    similar = {(i, j) for j in range(150) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    table = spark.createDataFrame([(i, x, i) for i, x in enumerate(lines)], "id long, line string, group long")
    found = {(r.a, r.b) for r in line_dedup.close_pairs(table, 0.8).collect()}
    assert similar and similar <= found and len(found) < 3 * len(similar) + 150
