"""Import rules beyond the golden file: replays, conflicts, type matching, rejects, reruns."""

import os
from decimal import Decimal

import pytest
from feeds import DEFAULT_HEADER, feed, record

from ledgerlane.operators.headers import MappingError, header_status
from ledgerlane.plans.retry import retry_rejects

A, B = "111111111111111111", "222222222222222222"


def rec(mid=A, name="Shop A", bdate="2025-01-02", ref="0001", tdate="2025-01-01", ttype="Sale", ctype="VI",
        card="411111******1111", amount="10.00"):
    return record(mid, name, bdate, ref, tdate, ttype, ctype, card, amount)


def ids(store, table="transactions"):
    return sorted(r.id for r in store.table(table).collect())


class Stopped(Exception):
    """Stands for a driver that dies."""


def stop_before(store, table, monkeypatch):
    write = type(store).write_load

    def stopping(self, name, load, rows):
        if name == table:
            raise Stopped
        write(self, name, load, rows)

    monkeypatch.setattr(type(store), "write_load", stopping)


def test_mapping_must_name_all_fields(spark):
    files, _ = feed(spark, [(1, DEFAULT_HEADER, [])])
    with pytest.raises(MappingError):
        header_status(files, {"merchant_id": "Merchant ID"})


def test_header_checks(spark):
    files, _ = feed(spark, [(1, DEFAULT_HEADER, []), (2, None, []),
                            (3, DEFAULT_HEADER.replace("Transaction Amount", "Transaction amount"), []),
                            (4, '"Terminal ID",' + DEFAULT_HEADER + ',"Merchant Name"', [])])
    got = {r.file_id: (r.status, r.missing) for r in header_status(files).collect()}
    assert got == {1: ("ok", []), 2: ("empty_file", []), 3: ("missing_header", ["Transaction Amount"]),
                   4: ("ok", [])}
