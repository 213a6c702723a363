"""Jobs over one small folder of made-up tables, with the expected rows written out."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from feeds import DEFAULT_HEADER, feed, record

from ledgerlane import jobs
from ledgerlane import schema as S
from ledgerlane.operators import validate
from ledgerlane.plans import maintenance
from ledgerlane.sources.store import GIVEN_STORE_FILES

DAY, OLD = dt.date(2025, 7, 1), dt.date(2025, 6, 1)


def sent(mid="1", name="Shop", ref="10", ttype="Sale", ctype="Visa", amount="5.00", day="2025-07-01"):
    return record(mid, name, day, ref, day, ttype, ctype, "c", amount)


STORE = {
    "merchants": [(1, "Old shop"), (9, None), (9, "Nine")],
    "batches": [(1, OLD, "1", 1), (2, OLD, "2", 9), (2, OLD, "2", 9)],
    "card_types": [(1, "Visa"), (2, "VISA"), (3, "Amex")],
    "transaction_types": [(1, "Sale"), (2, "Refund")],
    "transactions": [
        (1, 1, 1, 1, OLD, "c", Decimal("1.00")), (2, 1, 2, 3, OLD, None, Decimal("2.00")),
        (3, 2, 1, 3, DAY, "c", Decimal("3.00")),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    files, records = feed(spark, [
        (1, DEFAULT_HEADER, [sent(), sent(ctype="visa", name="Shop B"), sent(ctype="Diners", ttype="sale"), sent(amount="x")]),
        (2, DEFAULT_HEADER, [sent(mid="2", ref="11", ctype="DINERS", ttype="Void"), sent(ref="1", day="2025-06-01")]),
    ])
    files.write.parquet(f"{root}/feed_files.parquet")
    records.write.parquet(f"{root}/feed_records.parquet")
    for name, rows in STORE.items():
        spark.createDataFrame(rows, S.STORE_TABLES[name]).write.parquet(f"{root}/{GIVEN_STORE_FILES[name]}")
    return root


EXPECTED = {
    jobs.extract_card_types: [(1, "Visa"), (2, "Diners")],
    jobs.extract_transaction_types: [(1, "Sale"), (2, "Void")],
    jobs.new_type_names: [("card_type", 4, "Diners"), ("transaction_type", 3, "Void")],
    jobs.card_type_spellings: [
        ("DINERS", "Diners", 1), ("Diners", "Diners", 1), ("Visa", "Visa", 2), ("visa", "Visa", 1),
    ],
    jobs.lookup_card_type: [(1, 1), (2, 1), (3, None), (5, None), (6, 1)],
    jobs.lookup_transaction_type: [(1, 1), (2, 1), (3, 1), (5, None), (6, 1)],
    jobs.import_summary: [(1, "bad_amount", 1), (1, "loaded", 3), (2, "already_imported", 1), (2, "loaded", 1)],
    jobs.updated_top_merchants: [
        (1, 1, "Old shop", 5, Decimal("18.00")), (2, 2, "Shop", 1, Decimal("5.00")), (3, 9, "Nine", 1, Decimal("3.00")),
    ],
    jobs.check_keys: [
        ("store_batches", "duplicate_key", "date,ref_num", "2025-06-01|2", 2),
        ("store_batches", "duplicate_key", "id", "2", 2),
        ("store_card_types", "duplicate_key", "name", "VISA", 2),
        ("store_merchants", "duplicate_key", "id", "9", 2),
        ("store_merchants", "null_required", "name", None, 1),
        ("store_txns", "null_required", "card_number", None, 1),
    ],
    jobs.import_twice_idempotent: [
        ("store_batches", 3, 2, 0), ("store_card_types", 3, 1, 0), ("store_merchants", 3, 1, 0),
        ("store_txn_types", 2, 1, 0), ("store_txns", 3, 4, 0),
    ],
    jobs.merge_merchants: [(1, "Old shop", False), (2, "Shop", True), (9, "Nine", False)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, tables, job):
    assert sorted(map(tuple, job(spark, tables).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_fingerprints_tell_batches_apart(spark, tables):
    rows = jobs.batch_fingerprint(spark, tables).collect()
    assert sorted((str(r.batch_date), r.batch_ref_num, r.merchant_id) for r in rows) == [
        ("2025-06-01", "1", 1), ("2025-07-01", "10", 1), ("2025-07-01", "11", 2),
    ]
    assert len({r.fingerprint for r in rows}) == 3


def test_rejects_and_valid_records_make_up_the_feed(spark, tables, work):
    checked = validate.with_status(*jobs._feed(spark, tables))
    statuses = validate.write_checked(checked, work + "/checked").collect()
    rejects = [(r.record_id, r.status, r.amount) for r in spark.read.parquet(work + "/checked/rejected=true").collect()]
    assert rejects == [(4, "bad_amount", "x")]
    assert sorted(map(tuple, statuses)) == sorted((r.record_id, r.status) for r in checked.collect())
    assert checked.where("status = 'ok'").count() + len(rejects) == checked.count() == 6


def test_rewritten_table_replaces_the_old_one_whole(spark, tables, work):
    txns = jobs._store(spark, tables)["transactions"]
    target = work + "/txns"
    maintenance.rewrite_by_date(txns.where("id = 1"), target)
    maintenance.rewrite_by_date(txns, target)
    back = spark.read.schema(S.TRANSACTIONS).parquet(target)
    assert sorted(map(tuple, back.select(txns.columns).collect())) == STORE["transactions"]
    assert len(glob.glob(target + ".replaced-*")) == 1


def test_exported_file_is_in_line_order(spark, work):
    lines = spark.range(1, 2001).selectExpr("id AS line_no", "concat('line ', id) AS text").repartition(7)
    maintenance.write_feed_csv(lines, work + "/csv")
    (path,) = glob.glob(work + "/csv/*.csv")
    with open(path, newline="") as f:
        assert f.read() == "".join(f"line {n}\r\n" for n in range(1, 2001))
