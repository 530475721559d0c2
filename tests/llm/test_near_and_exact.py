"""Near and exact copies, compared with brute-force versions on small rows."""

import hashlib
import random
import re
import uuid

import pytest
import xxhash

from lakeload.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def brute_fingerprint(text, shingle=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def texts():
    """Made-up texts: near and exact copies, empty, blank, short and very long ones."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "délta", "İx", "zu", " nbsp", "x" * 40]
    base = [rng.choice(words) + str(rng.randrange(30)) for _ in range(400)]
    out = [None, "", " \t\n", "one", "One\x0btwo", " ".join(base), "\n".join(base), " ".join(base * 60)]
    for i in range(40):
        edited = list(base)
        for _ in range(i % 4):
            edited[rng.randrange(len(edited))] = "edited"
        out.append(" ".join(edited))
    return out + [" ".join(rng.choice(words) for _ in range(n)) for n in range(1, 30)]


@pytest.mark.parametrize("text", texts()[:20])
def test_fingerprint_matches_its_definition(text):
    got = simhash.fingerprint(None if text is None else text.encode())
    assert got % (1 << 64) == brute_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {0, -1, 1, 3, 7, -(1 << 63), (1 << 63) - 1}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(6):  # chains of small steps
            prints.add(x - (1 << 64) if x >> 63 else x)
            for _ in range(rng.randrange(1, 4)):
                x ^= 1 << rng.randrange(64)
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), distance)
    got = {p: p for p in prints} | {r.node: r.component for r in components.connected_components(found).collect()}
    assert got == brute_components(sorted(prints), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance)


def test_near_copies_match_brute_force(spark):
    docs = [(i, t) for i, t in enumerate(texts())] + [(5, texts()[5]), (None, "one")]
    got = simhash.near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = {i: brute_fingerprint(t) for i, t in docs if i is not None}
    want = brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None) == sorted(
        (i, f"{prints[i]:016x}", want[i]) for i, _ in docs if i is not None)
    assert [r.component_id for r in got if r.doc_id is None] == [want[3]]


def test_one_row_of_each_near_group_stays(spark):
    rows = [(2, "a b c d", "x"), (1, "A b c d", "y"), (1, "A b c d", "y"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "A b c d", "y"), (9, None, None)]


def test_different_texts_without_an_id_or_with_the_same_id_stay(spark):
    rows = [(None, "red apples fall"), (None, "blue whales sing at night"), (None, "Blue whales sing at night"), (None, "seven small ships"),
            (4, "seven small ships"), (5, "old maps of the coast"), (5, "new roads to the north")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "blue whales sing at night"), (0, "red apples fall"), (4, "seven small ships"), (5, "new roads to the north"), (5, "old maps of the coast")]


def test_components_of_chains_cycles_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 4), (4, 5)] + [(7, i) for i in range(200, 300)]
    links += [(8, 8), (None, 3), (3, None), (5, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = {a for link in links for a in link if a is not None} - {8}
    pairs = {frozenset(x) for x in links}
    want = brute_components(sorted(nodes), lambda a, b: frozenset((a, b)) in pairs)
    assert {n: got.get(n, n) for n in nodes} == want


def test_components_of_nothing(spark):
    assert components.connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def new_index(spark, folder):
    return exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", folder + "/index", buckets=3)


def test_index_remembers_earlier_documents(spark, work):
    index = new_index(spark, work)
    rows = [(4, "a  b"), (2, "a\tb"), (7, " a b"), (3, None), (5, ""), (2, "a\tb")]
    got = index.add(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [
        (2, 2, 3, True), (2, 2, 3, True), (3, 3, 2, True), (4, 2, 3, False), (5, 3, 2, False), (7, 7, 1, True)]
    assert {r.text_sha256 for r in got if r.doc_id == 4} == {hashlib.sha256(b"a b").hexdigest()}
    more = exact_dedup.DigestIndex(spark, index.name, index.path)
    assert more.buckets == 3
    got = more.add(spark.createDataFrame([(1, "a b"), (6, "new"), (7, " a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(1, 2, False), (6, 6, True), (7, 7, True)]
    assert index.table().count() == 4


def test_copies_are_dropped_with_all_columns_kept(spark, work):
    rows = [(1, "a b", "k"), (2, "a  b", None), (1, "other", "k"), (1, "a b", "k"), (None, "x", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = exact_dedup.drop_copies(docs, new_index(spark, work))
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b", "k"), (1, "other", "k"), (None, "x", "k")], key=str)


def test_empty_tables(spark, work):
    docs = spark.createDataFrame([], SCHEMA)
    assert new_index(spark, work).add(docs).count() == 0
    assert simhash.near_copies(docs).count() == 0
    assert simhash.drop_near_copies(docs).count() == 0
