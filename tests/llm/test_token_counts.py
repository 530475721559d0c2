"""Token counts agree with the tokeniser's own on whole texts."""

import os
import random

import pytest

from lakeload.llm.token_counts import ChunkedTokenizer, count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def odd_texts(n, size):
    """Made-up texts of letters, white space, marks, special strings and scripts that are spelled in bytes."""
    draw = random.Random(5)
    parts = ["a", "b", "the ", " ", "  ", "\n", "\t", "ing", "tion", "▁", "<s>", "</s>", "<0x41>", "漢字", "ꙮ", "𒀀𒀁", "🙂", "é", "=", "====", "\x00", "1", "000"]
    for _ in range(n):
        some = draw.sample(parts, draw.randint(1, 6))
        yield "".join(draw.choice(some) for _ in range(draw.randint(0, size)))


@pytest.mark.parametrize("chunk, overlap", [(4, 1), (16, 2), (50, 8)])
def test_spliced_chunks_equal_the_whole(chunk, overlap):
    tokenizer = ChunkedTokenizer(MODEL, chunk, overlap)
    for text in odd_texts(300, 120):
        assert tokenizer.encode(text).tolist() == tokenizer.whole.encode(text), repr(text)


def test_chunks_without_a_shared_token_grow(monkeypatch):
    tokenizer = ChunkedTokenizer(MODEL, 8, 2)
    tried, spliced = [], tokenizer._spliced
    monkeypatch.setattr(tokenizer, "_spliced", lambda text, chunk: tried.append(chunk) or spliced(text, chunk))
    monkeypatch.setattr(tokenizer, "_shared", lambda *chunks: None)
    text = "one word after another"
    assert tokenizer.encode(text).tolist() == tokenizer.whole.encode(text)
    assert tried == [8, 16, 32]


def test_every_row_gets_its_count(spark):
    long = "".join(odd_texts(40, 4000))
    texts = [None, "", " ", "plain words", "plain words", "<s>", long, "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts[:-1])) + [(None, texts[-1])], "doc_id long, text string").selectExpr("*", "'clash' as n_tokens", "1 as `a.b`")
    got = {r.doc_id: r for r in count_tokens(docs, MODEL, limit=3).collect()}
    whole = ChunkedTokenizer(MODEL).whole
    for i, t in zip([*range(7), None], texts):
        n = len(whole.encode(t or ""))
        assert got[i][1:] == (len((t or "").encode()), n, n > 3)
    assert count_tokens(docs.limit(0), MODEL).collect() == []
