"""Runs of repeated words agree with a search of every stretch for its smallest period."""

import random

import numpy as np

from lakeload.llm.repetition import SquareCatcher, collapse_runs, find_runs


def runs_by_definition(words, least=6):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            whole = words[start:start + length]
            smaller = any(whole[q:] == whole[:-q] for q in range(1, period))
            if end > start and length >= max(least, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def odd_sequences(n):
    draw = random.Random(3)
    for _ in range(n):
        letters = [bytes([97 + i]) for i in range(draw.randint(1, 4))]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            part = [draw.choice(letters) for _ in range(draw.randint(1, 24))]
            words += part * draw.randint(1, 7) + part[:draw.randint(0, len(part))]
        yield words


def test_runs_equal_their_definition():
    texts = list(odd_sequences(400))
    assert sum(map(len, texts)) > 20_000
    for words, runs in zip(texts, find_runs(texts), strict=True):
        assert runs == runs_by_definition(words), words


def test_words_may_come_one_at_a_time():
    for words in odd_sequences(25):
        catcher = SquareCatcher()
        for w in words:
            catcher.append(np.array([w[0]]))
        assert catcher.runs() == runs_by_definition(words)


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs([[b"so"] * 300_000, [], [b"a", b"b"] * 3]) == [[(0, 300_000, 1)], [], []]


def test_one_round_stays(spark):
    rows = [(1, "x a b a b a b a b y\n"), (2, None), (3, " \t"), (4, "no no no no no"), (4, "no  no no\nno no no"), (None, "é " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as runs", "1 as `a.b`")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()) == [
        (0, [(0, 7, 1)], "é"), (1, [(1, 8, 2)], "x a b y"), (2, [], ""), (3, [], ""), (4, [], "no no no no no"), (4, [(0, 6, 1)], "no")]
    assert collapse_runs(docs.limit(0)).collect() == []
