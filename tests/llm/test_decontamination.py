import random

from telemetra.llm import decontamination as D

WORDS = [f"word{k}" for k in range(500)]


def text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def replaced(rng, passage, n):
    words = passage.split()
    for k in rng.sample(range(len(words)), n):
        words[k] = "other"
    return " ".join(words)


def best_match(doc, item):
    """The best share of equal words over any aligned window, by trying every alignment."""
    a, b = doc.lower().split(), item.lower().split()
    size = min(len(b), D.WINDOW_WORDS)
    found = 0
    for shift in range(-len(b), len(a)):
        same = [0 <= shift + k < len(a) and a[shift + k] == b[k] for k in range(len(b))]
        found = max(found, *(sum(same[k : k + size]) / size for k in range(len(b) - size + 1)))
    return found


def test_overlaps_equal_trying_every_alignment(spark):
    rng = random.Random(4)
    items = [text(rng, n) for n in (8, 14, 20, 24, 40, 60)]
    docs = [text(rng, 80) for _ in range(10)] + ["", "short one"]
    for item in items:
        for swaps in (0, 1, len(item.split()) // 6, len(item.split()) // 2):
            docs.append(f"{text(rng, rng.randrange(30))} {replaced(rng, item, swaps)} {text(rng, rng.randrange(30))}")
    docs.append(items[3].upper().replace(" ", ", "))
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, ""), (97, "two words"), (0, items[0])], "item_id long, text string")
    table = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(docs)), (500, None, "x")], "doc_id long, text string, words string")
    found = {(r.doc_id, r.item_id) for r in D.benchmark_overlaps(table, benchmark).collect()}
    plain = {(i, k) for i, doc in enumerate(docs) for k, item in enumerate(items)
             if best_match(doc.replace(",", ""), item) >= D.MIN_SIMILARITY}
    assert found <= plain
    assert (12, 0) in found  # the shortest item, unchanged
    # A fifth of the words may be replaced; only the shortest item is too short for that.
    plain, found = ({(i, k) for i, k in pairs if k} for pairs in (plain, found))
    assert len(found) >= 0.95 * len(plain) and len(plain) > 14


def test_large_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    items = [text(rng, 30) for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(k, f"before {item} after") for k, item in enumerate(items)], "doc_id long, text string")
    monkeypatch.setattr(D, "MAX_BROADCAST_HASHES", 400)
    assert sorted((r.doc_id, r.item_id, r.similarity, r.word) for r in D.benchmark_overlaps(docs, benchmark).collect()) == [
        (k, k, 1.0, 2) for k in range(12)
    ]
    assert D.benchmark_overlaps(docs, benchmark.limit(0)).count() == D.benchmark_overlaps(docs.limit(0), benchmark).count() == 0
