"""The mix of sources: targets, exact quotas and whole documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlane.llm import mixing
from ledgerlane.llm.mixing import fill_targets, mix_sources, mixed_copies, split_quotas

SCHEMA = "doc_id long, text string, source string, block int, place string, size string"


def mixed(docs):
    return [(r.doc_id, r.size, r.source, r.source_size, r.target, r.taken, len(r.copies)) for r in mix_sources(docs).collect()]


def test_targets_are_filled_up_to_their_bound(spark):
    def targets(weights, total):
        rows = spark.createDataFrame(list(zip([1000, 100, 10, 0], weights)), "size long, weight double")
        return [r.target for r in fill_targets(rows, total, 2.0).orderBy(F.desc("size")).collect()]

    assert targets([5.0, 2.0, 1.0, 5.0], 1665.0) == pytest.approx([1445.0, 200.0, 20.0, 0.0])
    assert targets([1.0] * 4, 9999.0) == pytest.approx([2000.0, 200.0, 20.0, 0.0])


def test_small_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 8)
    rng = random.Random(2)
    names = [None, *(f"s{i:03}" for i in range(300))]
    rows = [(i, "w " * rng.randint(0, 20), names[i % 301] if i % 3 else "hot", 0, "p", "s") for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed(docs)
    assert len(found) == 6000 and sorted(found, key=str) == sorted(mixed(docs.repartition(5)), key=str)
    taken, sizes = Counter(), Counter()
    for _, size, source, _, _, words, copies in found:
        assert words == copies * size <= 2 * size
        taken[source] += words
        sizes[source] += size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        short = sum(min(weights[s] * level, 2 * sizes[s]) for s in sizes) < 1.5 * sum(sizes.values())
        low, high = (level, high) if short else (low, level)
    for _, _, source, source_size, target, _, _ in found:
        assert source_size == sizes[source]
        assert target == pytest.approx(min(weights[source] * low, 2 * sizes[source]))
        assert abs(taken[source] - target) <= 20
    shards = Counter(r.shard for r in mixed_copies(mix_sources(docs)).collect())
    assert len(shards) == 16


@pytest.mark.parametrize("shards", [1, 2, 5, 16])
def test_quotas_are_exact(shards):
    blocks = np.array([100, 7, 0, 33])
    quotas = split_quotas(blocks, shards, np.random.default_rng(1))
    assert quotas.shape == (shards, 4)
    assert (quotas.sum(axis=0) == blocks).all()
    assert np.ptp(quotas.sum(axis=1)) <= 1


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        source = rng.choices(["a", "b", "c", None], [30, 6, 3, 1])[0]
        rows.append((i, "word \n" * rng.randint(1, 60), source, i, "p", "s"))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed(docs.repartition(3))
    assert sorted(found, key=str) == sorted(mixed(docs.repartition(8, "text")), key=str)
    taken, targets, sizes = Counter(), {}, Counter()
    for _, size, source, source_size, target, words, copies in found:
        assert words == copies * size <= 2 * size
        taken[source] += words
        sizes[source] += size
        targets[source] = (target, source_size)
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, (target, source_size) in targets.items():
        assert source_size == sizes[source]
        assert target <= 2 * source_size
        assert abs(taken[source] - target) <= 60


def test_copies_are_spread_over_shards(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 0, "x", "y") for i in range(2000)], SCHEMA)
    copies = mixed_copies(mix_sources(docs)).collect()
    assert len(copies) == 3000
    shards = defaultdict(int)
    for r in copies:
        shards[r.shard] += 1
        assert r.block == 0
    assert len(shards) == 16 and max(shards.values()) < 1.5 * min(shards.values())


def test_odd_rows(spark):
    rows = [(1, None, "a", 1, "p", "s"), (2, "", None, 1, "p", "s"), (None, "x y", "a", 1, None, None), (3, "w " * 90_000, "a", 1, "p", "s")]
    found = mixed(spark.createDataFrame(rows + rows, SCHEMA))
    assert Counter((i, size) for i, size, *_ in found) == {(1, 0): 2, (2, 0): 2, (None, 2): 2, (3, 90_000): 2}
    assert mixed(spark.createDataFrame([], SCHEMA)) == []
    assert {x[5] for x in mixed(spark.createDataFrame(rows[:2], SCHEMA))} == {0}
