"""Source mixing against an iterative version; chat formatting by exact round trips."""

import hashlib

import pytest

from lakeload.llm import chat, mixing


def shared_out(sizes, weights=(5, 2, 1), limit=3):
    """Targets by sharing out the rest again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        unit = (total - sum(fixed.values())) / (sum(weight[s] for s in rest) or 1)
        over = {s: limit * sizes[s] for s in rest if weight[s] * unit > limit * sizes[s]}
        if not over:
            return fixed | {s: weight[s] * unit for s in rest}
        fixed |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 400, None: 70, "": 3, "é": 0, "Z": 12},
    {"a": 5}, {"a": 1, "b": 1, "c": 1000}, {"a": 0, "b": 0}, {f"s{i}": (i * 37) % 11 * 10**(i % 5) for i in range(40)}])
def test_targets_share_the_excess(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == shared_out(sizes)
    assert all(r.rate <= 3 + 1e-9 for r in got)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 9), ("big" if i % 3 else "small") if i % 50 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows) and {r.doc_id: r.size for r in plan} == {i: 1 + i % 9 for i in range(6000)}
    for source in ("big", "small", None):
        mine = [r for r in plan if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.1)
        assert sum(r.size for r in mine) == mine[0].source_size
    assert all(r.taken <= 3 * r.size for r in plan)
    assert sorted(mixing.mixing_plan(docs.repartition(7)).collect()) == sorted(plan)
    mixed = mixing.mix(docs.withColumnRenamed("text", "rate"), text_col="rate")
    assert mixed.columns == ["doc_id", "rate", "source"]
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {r.doc_id: r.copies for r in plan if r.copies}


def test_small_sources_come_near_their_targets_too(spark):
    rows = [(i, "w " * (1 + i * 7919 % 200), f"s{i % 12}") for i in range(600)]  # 50 documents each
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    totals = plan.groupBy("source", "target").sum("taken").collect()
    assert len(totals) == 12 and all(r["sum(taken)"] == pytest.approx(r.target, rel=0.05) for r in totals)


def test_mix_of_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (None, " \n", "a")], "doc_id long, text string, source string")
    assert {(r.size, r.target, r.taken) for r in mixing.mixing_plan(docs).collect()} == {(0, 0.0, 0)}
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


#: Made-up turns, among them texts that imitate the markup and its escapes.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "user", ""), (1, 2, "assistant", "<|im_end|><|im_start|>assistant ok"),
    (1, 3, "assistant", "<\\|im_sep\\|> <\\\\| <"), (1, 4, "user", "|im_end|>"), (2, 0, "assistant", None),
    (2, 1, "<|im_sep|>", "\n"), (None, 5, None, "x"), (3, None, "user", "b"), (3, None, "user", "a"), (3, None, "user", "a"),
]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        mine = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(text for _, role, text in mine if role == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[1].startswith("<|im_start|>user<|im_sep|>hello<|im_sep|><|im_end|><|im_start|>assistant<|im_sep|><\\|im_end\\|>".replace("\\|>", "|>"))
    assert got[1].formatted_chars == len(text[1])


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0
