"""Groups of near copies against a comparison of all pairs in plain Python."""

import random
import re

import pytest

from ledgerlane.llm import ngram_join
from ledgerlane.llm.ngram_join import one_of_each_group, similar_groups


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    """n_shingles and component of each row; rows must have ids."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                root[find(a)] = find(b)
    smallest = {}
    for k, (i, _) in enumerate(sets):
        smallest[find(k)] = min(i, smallest.get(find(k), i))
    return sorted((i, len(s), smallest[find(k)]) for k, (i, s) in enumerate(sets))


def near_copies(rng, n, lengths):
    """Made-up texts, many of them chains of edited copies."""
    rows, made = [], []
    for i in range(n):
        if made and rng.random() < 0.6:
            words = list(rng.choice(made))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        else:
            words = [f"w{rng.randrange(60)}" for _ in range(rng.choice(lengths))]
        made.append(words)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows


def found(docs):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect())


@pytest.mark.parametrize("lengths", [[1, 3, 5, 6, 8, 9, 12, 16], [20, 40, 80, 300]])
def test_random_texts(spark, lengths):
    rows = near_copies(random.Random(len(lengths)), 220, lengths)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS set_id", "1 AS cluster")
    assert found(docs.repartition(5)) == expected(rows)


def test_clusters_and_ranges_that_are_split(spark, monkeypatch):
    """With tiny bounds, large groups take the same way as on a large corpus."""
    monkeypatch.setattr(ngram_join, "UNIT_SHINGLES", 300)
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", 500)
    rng = random.Random(5)
    base = [f"b{i}" for i in range(60)]
    rows = near_copies(rng, 120, [20, 60])
    for i in range(200, 280):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, long), (8, long + " end"), (8, long), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == expected(rows)


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (None, "x y"), (None, None)]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in groups) == [
        ("3", 2, "3"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "3"),
    ]
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_one_of_each_group_stays(spark):
    text = " ".join(f"t{i}" for i in range(50))
    rows = [(5, text, "x"), (2, text + " more", "y"), (2, text + " more", "y"), (7, "other words", "z"), (8, None, None), (9, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.number) for r in kept.collect()) == [(2, "y"), (7, "z"), (8, None), (9, "k")]
