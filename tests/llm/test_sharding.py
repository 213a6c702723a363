"""Rendezvous sharding: shares by weight, few moves, gapless slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlane.llm.sharding import rendezvous_shard, shard_documents, with_shards


def test_shares_follow_weights(spark):
    keys = spark.range(40_000).withColumnRenamed("id", "doc_id")
    counts = Counter(r.shard for r in with_shards(keys, [1.0, 2.0, 0.0, 1.0]).collect())
    assert counts[2] == 0
    assert abs(counts[1] - 20_000) < 600
    assert abs(counts[0] - 10_000) < 600


@pytest.mark.parametrize("weights", [[], [0.0], [1.0, -1.0]])
def test_bad_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = [(i, f"text {i}", 0, "p") for i in range(5000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, place int, slot_group string"), 16).collect()
    moved = [r for r in found if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {16}
    assert 200 < len(moved) < 400  # a seventeenth is 294


def test_odd_rows_and_gapless_slots(spark):
    texts = [None, "", "é\U0001f600", "x" * 200_000]
    rows = [(i // 3 if i % 7 else None, texts[i % 4]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_documents(docs.repartition(7), 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
