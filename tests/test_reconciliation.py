"""Refunds, renumbered batches and similar names against plain loops."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pytest
from compare import duck, duck_rows, spark_rows

from ledgerlane import jobs
from ledgerlane.operators import refunds, similar_names
from ledgerlane.operators.renumbered import RENUMBERED_BATCHES_SQL


def sequential_refunds(rows):
    """Each refund takes the latest sale of its merchant, card and amount that is left."""
    held, out = {}, {}
    for source, i, merchant, card, date, amount in sorted(rows, key=lambda r: (r[4], r[0] == "staged", r[1])):
        sales = held.setdefault((merchant, card, abs(amount)), []) if card is not None else []
        if amount > 0:
            sales.append((source, i, date))
        elif amount < 0:
            sale = sales.pop() if sales else None
            out[source, i] = (*sale[:2], (date - sale[2]).days) if sale else (None, None, None)
    return out


def found_refunds(df):
    return {(r.refund_source, r.refund_id): (r.sale_source, r.sale_id, r.days) for r in df.collect()}


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_random_refunds(spark, monkeypatch, block):
    monkeypatch.setattr(refunds, "BLOCK_IDS", block)
    rng = random.Random(block)
    rows = [
        (rng.choice(["stored", "staged"]), i, rng.randint(1, 2), rng.choice(["4111", "4111", "5500", None]),
         dt.date(2025, 1, rng.randint(1, 9)), Decimal(rng.choice([-10, -10, 10, 10, 10, 25, -25, 0])))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "source string, id long, merchant_id long, card_number string, date date, amount decimal(18,2)")
    assert found_refunds(refunds.match_refunds(df.repartition(5))) == sequential_refunds(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refunds_of_tables(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    rows = duck(folder).sql("""
        SELECT 'stored', t.id, b.merchant_id, card_number, t.date, amount
        FROM store_txns t JOIN (SELECT DISTINCT id, merchant_id FROM store_batches) b ON b.id = t.batch_id
        UNION ALL SELECT 'staged', record_id, merchant_id, card_number, transaction_date, amount FROM staged_records
    """).fetchall()
    assert found_refunds(jobs.refund_matches(spark, folder)) == sequential_refunds(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_renumbered_batches(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    df = jobs.renumbered_batches(spark, folder)
    assert spark_rows(df, df.columns) == duck_rows(duck(folder), RENUMBERED_BATCHES_SQL, df.columns)


def similar(a, b):
    if [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"] or a == b:
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_similar_names_against_all_pairs(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("ab1é😀") for _ in range(rng.randint(1, 6))) for _ in range(300)}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = [tuple(r) for r in similar_names.similar_pairs(df).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a, b in itertools.combinations(sorted(names), 2) if similar(a, b)}


def test_similar_merchants_of_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = duck(folder).sql("""
        SELECT id, name FROM store_merchants UNION SELECT merchant_id, merchant_name FROM staged_records""").fetchall()
    ids = {}
    for i, name in rows:
        plain = "".join(c.lower() if c.isascii() else c for c in (name or "").strip(" "))
        if plain:
            ids.setdefault(plain, set()).add(i)
    expected = {
        (a, b, len(ids[a]), len(ids[b]), min(ids[a]), min(ids[b]))
        for a, b in itertools.combinations(sorted(ids), 2) if abs(len(a) - len(b)) < 2 and similar(a, b)
    }
    assert expected
    assert {tuple(r) for r in jobs.similar_merchant_names(spark, folder).collect()} == expected
