import random
import re

import numpy as np
import pytest

from telemetra.llm import minhash as M


def plain_set(text, n=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(docs, percent=85):
    """Smallest id reachable through links, by comparing the sets of every pair."""
    sets = [(doc_id, plain_set(text)) for doc_id, text in docs]
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and 100 * len(x & y) >= percent * len(x | y)]
    label, changed = {doc_id: doc_id for doc_id, _ in sets}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def corpus(seed, groups=25, copies=8):
    """Made-up texts with copies that differ in some words, about as often linked as not."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = []
    for _ in range(groups):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 12, 60, 200]))
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c d", "A b c d E", "é É ß a\x1cb x\x0by", "to be or not " * 9, "w " * 90000])
def test_sets_have_as_many_shingles_as_a_plain_count(text):
    found = M.shingle_set(text and text.encode())
    assert len(found) == len(plain_set(text)) and sorted(set(found.tolist())) == found.tolist()


def test_sets_do_not_depend_on_gaps_or_slices():
    words = [f"word{k * k}" for k in range(30000)]
    found = M.shingle_set(" ".join(words).encode())
    assert len(found) == len(words) - 4
    assert np.array_equal(found, M.shingle_set("\n\t ".join(words).upper().encode()))


def test_sketches_bound_the_differing_samples():
    rng = np.random.default_rng(3)
    whole = M.mixed(np.arange(1000, dtype="u8"))
    samples = M.bands_for(85) * 5
    for size in (500, 900, 990):
        a, b = M.smallest_hashes(whole, samples), M.smallest_hashes(rng.permutation(whole)[:size], samples)
        bits = int(np.bitwise_count(M.odd_sketch(a) ^ M.odd_sketch(b)).sum())
        assert bits <= 2 * np.count_nonzero(a != b)
        assert abs(np.mean(a == b) - size / 1000) < 0.15


@pytest.mark.parametrize("seed,block_sets", [(1, 4096), (2, 4096), (3, 3)])
def test_components_equal_those_of_all_pairs(spark, seed, block_sets):
    docs = corpus(seed)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, node string, key int")
    found = M.similar_documents(table, block_sets=block_sets).collect()
    expected = plain_components(docs)
    assert len(set(expected.values())) < len(docs) - 40
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(plain_set(t)) for i, t in docs}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows_have_defined_results(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (5, text), (5, text), (5, "quite different words are in here today"), (7, text), (8, None), (9, ""), (3, "quite different words are in here today")]
    found = M.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [
        (3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True), (9, 9, True)
    ]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert M.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_of_near_copies_need_about_one_link_per_text(spark, monkeypatch):
    # Made-up near copies of one text.
    rng, words = random.Random(4), [f"w{k}" for k in range(200)]
    docs = [(n, " ".join(rng.choice(["x", "y", "z"]) + w if rng.random() < 0.02 else w for w in words)) for n in range(300)]
    counts, components = [], M.connected_components
    monkeypatch.setattr(M, "connected_components", lambda links: counts.append(links.count()) or components(links))
    found = M.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components(docs)
    assert counts[0] < 2 * len(docs)
