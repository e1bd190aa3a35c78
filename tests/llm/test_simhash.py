import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from telemetra.llm import simhash


def plain_fingerprint(text, n=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(items, radius):
    """Smallest id reachable through links, by comparing every pair."""
    label = {doc_id: doc_id for doc_id, _ in items}
    changed = True
    while changed:
        changed = False
        for a, x in items:
            for b, y in items:
                if (x ^ y).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_equal_a_plain_count(monkeypatch):
    rng = random.Random(5)
    words = ["Ab", "ÀB", "c", "d e", "f\x0bg", "h\x1ci", "", "\n"]
    texts = [None, "", "  ", "one", "one two", *(" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(300))]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    blocks = simhash._word_blocks
    monkeypatch.setattr(simhash, "_word_blocks", lambda text: blocks(text, 10))
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_distances_equal_bit_counts(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(9)}
    values = np.array(sorted(values), "<u8")
    planes = simhash.bit_planes(values)
    packed = simhash.within_distance(values, planes, np.zeros((len(values), planes.shape[1]), "<u8"), radius)
    found = np.unpackbits(packed.view("u1"), axis=1, bitorder="little")[:, : len(values)]
    assert found.tolist() == [[int((int(a) ^ int(b)).bit_count() <= radius) for b in values] for a in values]


def flipped(rng, value, n):
    return value ^ sum(1 << k for k in rng.sample(range(64), n))


@pytest.mark.parametrize("radius,largest_bucket", [(2, 1 << 15), (2, 3), (4, 1 << 15)])
def test_links_connect_what_all_pairs_connect(spark, radius, largest_bucket):
    rng = random.Random(11)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(4):  # chains of small steps
        values += [flipped(rng, v, rng.randrange(1, 4)) for v in values[-60:]]
    items = [(v - (1 << 64) if v >> 63 else v, v) for v in set(values)]
    links = simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v, _ in items], "fingerprint long"), radius, largest_bucket
    )
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {v: found.get(v, v) for v, _ in items} == plain_components(items, radius)


def test_documents_get_the_smallest_id_of_their_group(spark):
    text = "the quick brown fox jumps over the lazy dog near the river bank " * 30
    rows = [(9, text), (4, text.upper()), (6, text + "today"), (2, "something else entirely is written here"), (8, None), (3, ""), (4, text)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    found = simhash.near_duplicates(docs).collect()
    items = [(r.doc_id, plain_fingerprint(t)) for r, t in ((r, dict(rows)[r.doc_id]) for r in found)]
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == plain_components(items, 2)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_radius_is_checked(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), radius=3)
