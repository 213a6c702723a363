"""Whole-table imports against a sequential record-by-record implementation."""

import os
import unicodedata

import pytest
from compare import duck

from ledgerlane import jobs
from ledgerlane.operators.validate import CHECKED_RECORDS_SQL


def type_key(name):
    """Primary-strength key for the type names in the test data: no case, accents or width."""
    s = (name or "").rstrip(" ")
    s = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in s if not unicodedata.combining(ch)).casefold()


def checked(con, records="feed_records"):
    return con.sql(CHECKED_RECORDS_SQL.replace("feed_records", records) + """
        SELECT c.record_id, c.status, o.mid, o.bdate, o.batch_ref_num, c.merchant_name, c.transaction_type, c.card_type
        FROM checked c LEFT JOIN ok o USING (record_id) ORDER BY c.record_id""").fetchall()


def stored(con, with_store):
    """Batches, ids of those with transactions, types and the largest transaction id."""
    if with_store:
        sb = con.sql("SELECT id, date, ref_num, merchant_id FROM store_batches").fetchall()
        used = {r[0] for r in con.sql("SELECT DISTINCT batch_id FROM store_txns").fetchall()}
        types = {k: con.sql(f"SELECT id, name FROM {t}").fetchall()
                 for k, t in (("ct", "store_card_types"), ("tt", "store_txn_types"))}
        max_txn = con.sql("SELECT coalesce(max(id), 0) FROM store_txns").fetchall()[0][0]
    else:
        sb, used, types, max_txn = [], set(), {"ct": [], "tt": []}, 0
    return sb, used, types, max_txn


def sequential_import(recs, sb, used, types, max_txn):
    stored, loaded_ids, pairs = {}, {}, set()
    for bid, d, ref, m in sb:
        key = (d, ref, m)
        stored[key] = min(stored.get(key, bid), bid)
        pairs.add((d, ref))
        if bid in used:
            loaded_ids[key] = min(loaded_ids.get(key, bid), bid)
    owner = {}
    for rid, st, mid, d, ref, *_ in recs:
        key = (d, ref, mid)
        if st == "ok" and not ((d, ref) in pairs and key not in stored):
            owner.setdefault((d, ref), mid)
    next_batch = max([b[0] for b in sb], default=0) + 1
    type_ids = {}
    for k, rows in types.items():
        ids = {}
        for tid, name in rows:
            ids[type_key(name)] = min(ids.get(type_key(name), tid), tid)
        type_ids[k] = [ids, max([r[0] for r in rows], default=0) + 1]
    new_batches, out, txn = {}, {}, max_txn
    for rid, st, mid, d, ref, name, tt, ct in recs:
        key = (d, ref, mid)
        if st != "ok":
            out[rid] = (st, None, None, None, None, None)
            continue
        if key in loaded_ids:
            out[rid] = ("already_imported",) + (None,) * 5
            continue
        if ((d, ref) in pairs and key not in stored) or owner[(d, ref)] != mid:
            out[rid] = ("batch_key_conflict",) + (None,) * 5
            continue
        if key in stored:
            bid = stored[key]
        else:
            if key not in new_batches:
                new_batches[key] = next_batch
                next_batch += 1
            bid = new_batches[key]
        got = []
        for k, value in (("tt", tt), ("ct", ct)):
            ids, nxt = type_ids[k]
            tk = type_key(value)
            if tk not in ids:
                ids[tk] = nxt
                type_ids[k][1] = nxt + 1
            got.append(ids[tk])
        txn += 1
        out[rid] = ("loaded", txn, bid, mid, got[0], got[1])
    return out


def by_record(results):
    return {r.record_id: (r.status, r.transaction_id, r.batch_id, r.merchant_id, r.type_id, r.card_type_id)
            for r in results.collect()}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("tables", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("job,with_store", [(jobs.import_feed, False), (jobs.resume_import, True)],
                         ids=["import_feed", "resume_import"])
def test_import_matches_sequential(spark, tables, job, with_store):
    con = duck(tables)
    assert by_record(job(spark, tables)) == sequential_import(checked(con), *stored(con, with_store))


REPAIRED_SQL = CHECKED_RECORDS_SQL + r"""
SELECT record_id, file_id, line_no, trim(merchant_id, ' ') AS merchant_id, merchant_name,
       regexp_replace(batch_date, '^(\d{4})(/(\d\d)/|(\d\d))(\d\d)$', '\1-\3\4-\5') AS batch_date, batch_ref_num,
       regexp_replace(transaction_date, '^(\d{4})(/(\d\d)/|(\d\d))(\d\d)$', '\1-\3\4-\5') AS transaction_date,
       transaction_type, card_type, card_number, replace(regexp_replace(amount, '^[$]', ''), ',', '') AS amount
FROM checked WHERE status NOT IN ('ok', 'bad_header')
"""


@pytest.mark.parametrize("tables", _dirs(), ids=os.path.basename)
def test_retry_matches_sequential(spark, tables):
    con = duck(tables)
    batches, used, types, largest = stored(con, True)
    records = checked(con)
    first = sequential_import(records, batches, used, types, largest)
    # The store after the first import, whose batches still take records.
    for rid, _, mid, date, ref, _, transaction_type, card_type in records:
        status, txn, batch, _, type_id, card_type_id = first[rid]
        if status == "loaded":
            largest = max(largest, txn)
            batches.append((batch, date, ref, mid))
            types["tt"].append((type_id, transaction_type))
            types["ct"].append((card_type_id, card_type))
    con.sql("CREATE TABLE repaired_records AS " + REPAIRED_SQL)
    expected = sequential_import(checked(con, "repaired_records"), batches, used, types, largest)
    assert "loaded" in {status for status, *_ in expected.values()}
    assert by_record(jobs.retry_rejects(spark, tables)) == expected
