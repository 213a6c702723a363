"""Ordered numbering and segmented running totals against brute force."""

import random

from pyspark.sql import functions as F

from ledgerlane.operators.ids import number_in_order, segmented_scan


def test_number_in_order_matches_sorted_rank(spark):
    rng = random.Random(7)
    keys = rng.sample(range(-10**9, 10**9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in number_in_order(df, "k", 101, "n").collect()}
    assert got == {k: 101 + i for i, k in enumerate(sorted(keys))}


def test_number_in_order_empty(spark):
    df = spark.createDataFrame([], "k long")
    assert number_in_order(df, "k", 1, "n").count() == 0


def test_segmented_scan_sum_and_max(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 3), rng.choice([None, i])) for g in ("a", "b") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "g string, pos long, v long, m long")
    s = {(r.g, r.pos): r.before for r in segmented_scan(df, ["g"], "pos", "v", "before", width=16).collect()}
    mx = {(r.g, r.pos): r.before for r in segmented_scan(df, ["g"], "pos", "m", "before", how="max", width=16).collect()}
    for g in ("a", "b"):
        run, best = 0, None
        for _, i, v, m in [r for r in rows if r[0] == g]:
            assert s[(g, i)] == run
            assert mx[(g, i)] == best
            run += v
            best = m if best is None else (best if m is None else max(best, m))
