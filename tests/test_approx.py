"""Approximate reports stay within their stated error against exact answers."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from ledgerlane import jobs


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("tables", _dirs(), ids=os.path.basename)
def test_distinct_cards_error(spark, tables):
    est = jobs.approx_distinct_cards(spark, tables)
    exact = jobs.settlement_view(spark, tables).groupBy("merchant_id").agg(
        F.count_distinct("card_number").alias("x")
    )
    rows = est.join(exact, "merchant_id", "full").collect()
    assert all(r.cards is not None and r.x is not None for r in rows)
    within5 = sum(1 for r in rows if abs(r.cards - r.x) <= 0.05 * r.x)
    assert within5 >= 0.95 * len(rows)
    assert all(abs(r.cards - r.x) <= 0.15 * r.x for r in rows)
    assert all(abs(r.cards - r.x) <= 1 for r in rows if r.x < 100)


@pytest.mark.parametrize("tables", _dirs(), ids=os.path.basename)
def test_amount_quantiles_rank_error(spark, tables):
    amounts = collections.defaultdict(list)
    for r in jobs.settlement_view(spark, tables).select("card_type", "amount").collect():
        amounts[r.card_type].append(r.amount)
    got = jobs.approx_amount_quantiles(spark, tables).collect()
    assert {r.card_type for r in got} == set(amounts)
    for r in got:
        a = sorted(amounts[r.card_type])
        n = len(a)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
