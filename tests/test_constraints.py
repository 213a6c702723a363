"""Store constraints against a sequential loader that takes one row after another."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlane import schema as S
from ledgerlane.operators.constraints import enforce_constraints, first_come, refused_rows
from ledgerlane.operators.integrity import TABLE_NAMES, check_keys, check_references

DAY = dt.date(2025, 1, 1)


def sequential(rows, keys):
    """Row -> whether it is taken, in order; a refused row frees its keys."""
    taken, out = [set() for _ in keys], {}
    for row in sorted(set(rows)):
        values = [tuple(row[i] for i in key) for key in keys]
        out[row] = not any(v in t for v, t in zip(values, taken))
        if out[row]:
            for v, t in zip(values, taken):
                t.add(v)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_first_come_with_chains_of_shared_keys(spark, seed):
    rng = random.Random(seed)
    rows = [(i // 2, rng.randint(0, 9), rng.randint(0, 9)) for i in range(60)]
    df = spark.createDataFrame(sorted(set(rows)), "a int, b int, c int")
    found = {(r.a, r.b, r.c): r.accepted for r in first_come(df, ["a", "b", "c"], [["a"], ["b", "c"]]).collect()}
    assert found == sequential(rows, [[0], [1, 2]])


def store(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), schema) for n, schema in S.STORE_TABLES.items()}


def test_every_rule(spark):
    tables = store(
        spark,
        merchants=[(1, "b"), (1, "a"), (1, None), (2, None), (None, "x")],
        card_types=[(1, "VI"), (2, "vi "), (3, "MC"), (3, "AX")],
        transaction_types=[(1, None), (2, ""), (3, "Sale")],
        batches=[
            (1, DAY, "1", 9), (2, DAY, "1", 1), (2, DAY, "1", 1), (3, DAY, "1", 2), (4, DAY, "2", 2), (4, DAY, "3", 2),
            (5, DAY, "3", 2), (6, None, "4", 1),
        ],
        transactions=[
            (1, 2, 3, 1, DAY, None, Decimal(1)), (2, 3, 3, 1, DAY, "c", Decimal(1)), (3, 2, 3, 2, DAY, "c", Decimal(1)), (4, 2, 2, 1, DAY, "c", Decimal(1)),
            (5, 5, 3, 3, DAY, "c", Decimal(1)), (5, 5, 3, 3, DAY, "c", Decimal(1)), (6, None, 3, 3, DAY, "c", Decimal(1)),
        ],
    )
    enforced = enforce_constraints(tables)
    got = {n: sorted(tuple(r)[:4] for r in rows.collect()) for n, rows in enforced.accepted.items()}
    assert got["merchants"] == [(1, "a"), (2, "")]
    assert got["card_types"] == [(1, "VI"), (3, "AX")]
    assert got["transaction_types"] == [(1, None), (3, "Sale")]
    assert got["batches"] == [(2, DAY, "1", 1), (4, DAY, "2", 2), (5, DAY, "3", 2)]
    assert got["transactions"] == [(1, 2, 3, 1), (5, 5, 3, 3)]
    refused = Counter({(r.table, r.id, r.reason): r.rows for r in refused_rows(enforced.refused).collect()})
    assert refused == {
        ("store_merchants", 1, "duplicate_key"): 2, ("store_merchants", None, "missing_value"): 1,
        ("store_card_types", 2, "duplicate_key"): 1, ("store_card_types", 3, "duplicate_key"): 1,
        ("store_txn_types", 2, "duplicate_key"): 1,
        ("store_batches", 1, "missing_parent"): 1, ("store_batches", 2, "duplicate_key"): 1,
        ("store_batches", 3, "duplicate_key"): 1, ("store_batches", 4, "duplicate_key"): 1,
        ("store_batches", 6, "missing_value"): 1,
        ("store_txns", 2, "missing_parent"): 1, ("store_txns", 3, "missing_parent"): 1,
        ("store_txns", 4, "missing_parent"): 1, ("store_txns", 5, "duplicate_key"): 1,
        ("store_txns", 6, "missing_value"): 1,
    }
    for name, rows in tables.items():
        n = sum(v for (table, *_), v in refused.items() if table == TABLE_NAMES[name])
        assert len(got[name]) + n == rows.count()
    assert check_keys(enforced.accepted).isEmpty() and check_references(enforced.accepted).isEmpty()


def test_empty_store(spark):
    assert refused_rows(enforce_constraints(store(spark)).refused).isEmpty()
