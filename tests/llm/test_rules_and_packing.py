"""Text counts and binomial bounds against brute force; packing by an exact round trip."""

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm import packing, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def brute_counts(text):
    words = re.findall(WORD, text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def odd_texts():
    """Made-up texts: empty, blank, repeated lines and runs of words, symbols, other alphabets, very long ones."""
    rng = random.Random(5)
    out = [None, "", " \n\t", "a", "\n\na\n\n", "x\ny\nx\nx \n x", "Ünï cödé 😀 <|&|> $$$ ###   b\x0bc\x1fd"]
    for n in (7, 8, 9, 15, 16, 17, 40, 300):
        out += ["w " * n, " ".join(str(rng.randrange(3)) for _ in range(n)), " ".join(f"{rng.randrange(10**6)}" for _ in range(n))]
    run = " ".join(map(str, range(9)))
    return out + [f"{run} x {run}", f"{run} {run} y\n{run}", "long text\n" * 20000 + " ".join(map(str, range(30000)))]


def test_counts_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.text_counts(docs).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(odd_texts())}


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 40, 700) for k in (0, 1, 5, 13) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for r in rows.collect():
        exact = sum(comb(r.n, j) * 0.02**j * 0.98**(r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(1.0 if r.k >= 0.02 * r.n else exact)


def test_cutoffs_reject_few_good_documents(spark):
    rng = random.Random(1)
    plain = [" ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(1200)]
    marked = [" ".join(f"w{rng.randrange(9999)}$$$" for _ in range(60)) for _ in range(60)]
    rows = [(i, t, "en" if i % 4 else None) for i, t in enumerate(plain + marked)] + [(-1, None, "en"), (-2, "too short", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1200)] + [(i, 0) for i in range(1200, 1260)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    assert len(kept) == len(rows) and not kept[-1] and not kept[-2]
    assert all(kept[i] for i in range(1200)) and not any(kept[i] for i in range(1200, 1260))
    # Where marks are common among good documents, no cutoff may reject them.
    assert quality_rules.judge(docs, labels.withColumn("quality", F.lit(1))).filter("doc_id >= 1200 and kept").count() == 60
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).count() == 0
    assert quality_rules.judge(docs, labels.limit(0)).filter("kept").count() == 1260


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Made-up texts on which word-wise encoding could go astray.
HARD = [None, "", " ", "it's they'll x's. 'S", "é café, á!", "ΑΣ ΟΔΟΣ. Σ", "a<|endoftext|>b <|startoftext|>, x|>", "end...\x1cb c d",
        "12.5% $$$a$$ x.,;y .,;", "İstanbul ǅ ﬁ, ß!", "日本語。テキスト!", "a" * 5000, "﻿​. ́x"]


def test_packing_keeps_every_id_once(spark, tokenizer_file):
    rng = random.Random(2)
    texts = HARD + [" ".join(rng.choice("the quick, brown fox. jumps! Überall").strip() + str(rng.randrange(50)) for _ in range(rng.randrange(900))) for _ in range(150)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = packing.pack(packing.pieces(docs, tokenizer_file, length=512, keep_ids=True), length=512).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    parts, sequences = defaultdict(set), defaultdict(list)
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id])
        parts[r.doc_id].add((r.start, tuple(array("I", bytes(r.ids)))))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in parts.items()} == want
    assert sum(r.length for r in got) == sum(len(want[i]) for i, _ in rows)
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 512
    assert packing.pack(packing.pieces(docs.limit(0), tokenizer_file)).count() == 0


def test_little_padding_is_left():
    rng = np.random.default_rng(4)
    lengths = [2048] * 500 + np.minimum(2048, rng.lognormal(5.5, 1.2, 6000).astype(int) + 1).tolist()
    bins, offsets = packing.first_fit_decreasing(lengths, 2048)
    assert max(o + n for o, n in zip(offsets, lengths)) <= 2048
    assert sum(lengths) > 0.99 * 2048 * (max(bins) + 1)


def test_first_fit_decreasing_matches_a_plain_search():
    rng = random.Random(4)
    for n in (1, 2, 3, 50, 700):
        lengths = [rng.randrange(1, 101) for _ in range(n)]
        room, want = [], {}
        for i in sorted(range(n), key=lengths.__getitem__, reverse=True):
            b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
            room += [100] * (b == len(room))
            want[i] = (b, 100 - room[b])
            room[b] -= lengths[i]
        assert dict(enumerate(zip(*packing.first_fit_decreasing(lengths, 100)))) == want
