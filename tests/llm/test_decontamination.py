"""Leaks of benchmark items against a comparison with every window."""

import random

import numpy as np

from ledgerlane.llm import decontamination
from ledgerlane.llm.decontamination import BITS, RADIUS, SIMILARITY, Items, as_blocks, find_leaks, with_leaks, within_radius
from ledgerlane.llm.words import shingle_hashes, word_hashes


def text_of(rng, n, words=5000):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def hashes(words):
    return shingle_hashes(word_hashes([" ".join(words)])[0])


def every_window(shingles, items):
    out = {}
    for item in items.items:
        width = min(item.size, len(shingles))
        best = max(items.similarity(item, shingles[a : a + width]) for a in range(len(shingles) - width + 1))
        if best >= SIMILARITY:
            out[item.id] = round(best, 9)
    return out


def test_all_windows_within_the_threshold_are_found():
    rng = random.Random(2)
    passages = [text_of(rng, rng.randint(8, 70)) for _ in range(40)]
    items = Items([str(i) for i in range(40)], [" ".join(p) for p in passages])
    leaks = 0
    for _ in range(60):
        words = text_of(rng, rng.randint(0, 200))
        for passage in rng.sample(passages, 2):
            copy = list(passage)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "edited"
            words += copy + text_of(rng, rng.randint(0, 50))
        found = find_leaks(hashes(words), items)
        assert {i: round(like, 9) for i, _, _, like in found} == every_window(hashes(words), items)
        leaks += len(found)
    assert leaks > 60


def test_odd_rows(spark):
    rng = random.Random(4)
    passage = text_of(rng, 30)
    benchmark = spark.createDataFrame(
        [("a", " ".join(passage)), ("short", "one two"), ("none", None), (None, " ".join(text_of(rng, 20)))], "item_id string, text string"
    )
    long = text_of(rng, 50_000)
    rows = [
        (1, None, 1), (2, "", 1), (3, "one two", 1), (4, " ".join(passage).upper(), 1), (4, " ".join(passage), 2),
        (5, " ".join(long[:30_000] + passage + long[30_000:]), 1), (6, " ".join(long), 1), (None, "\n".join(passage), 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    found = sorted((str(r.doc_id), [(x.item_id, x.start, x.words) for x in r.leaks]) for r in with_leaks(docs, benchmark).collect())
    assert found == [
        ("1", []), ("2", []), ("3", [("short", 0, 2)]), ("4", [("a", 0, 30)]), ("4", [("a", 0, 30)]), ("5", [("a", 30_000, 30)]), ("6", []),
        ("None", [("a", 0, 30)]),
    ]
    assert with_leaks(docs.limit(0), benchmark).collect() == []
    assert all(r.leaks == [] for r in with_leaks(docs, benchmark.limit(0)).collect())


def test_items_in_several_passes_give_the_leaks_of_one(spark, monkeypatch):
    rng = random.Random(6)
    stem = text_of(rng, 12)
    # Items that begin alike, so that the weights of their shingles depend on items of other passes.
    passages = [stem + text_of(rng, rng.randint(4, 40)) for _ in range(30)] + [["yes", "it", "is"], stem[:5]]
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    texts = []
    for passage in passages * 2:
        copy = list(passage)
        for _ in range(rng.choice([0, 1, 2])):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(text_of(rng, 30) + copy + text_of(rng, 30)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def leaks():
        return {r.doc_id: [(x.item_id, x.start, x.words, round(x.similarity, 9)) for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}

    once = leaks()
    assert sum(map(len, once.values())) > 40
    monkeypatch.setattr(decontamination, "CHARS_PER_PASS", 1200)
    assert leaks() == once


def test_blocks_miss_no_fingerprint_within_the_radius():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2, (40, BITS)).astype(bool)
    near = bits[rng.integers(0, 40, 600)] ^ (rng.random((600, BITS)) < rng.uniform(0.2, 0.45, (600, 1)))
    distance = (near[:, None] != bits[None]).sum(axis=2)
    found = within_radius(as_blocks(near), as_blocks(bits))
    assert sorted(map(tuple, found.tolist())) == sorted(map(tuple, np.argwhere(distance <= RADIUS).tolist()))


def test_no_items():
    assert find_leaks(np.arange(9, dtype=np.uint64), Items([], [])) == []
