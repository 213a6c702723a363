"""What moves between tasks, and how much text goes along."""

import pytest
from feeds import DEFAULT_HEADER, feed, record

from ledgerlane import schema as S
from ledgerlane.operators import normalize, profile, validate


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sent(ref="1", ttype="Sale", ctype="Visa", name="Shop"):
    return record("7", name, "2025-01-02", ref, "2025-01-01", ttype, ctype, "4111", "1.00")


@pytest.mark.parametrize("name_col", ["transaction_type", "card_type"])
def test_type_lookup_does_not_gather_records_by_type(spark, name_col):
    ok = validate.ok_records(*feed(spark, [(1, DEFAULT_HEADER, [sent(), sent(ttype="SALE", ctype="visa"), sent(ttype="Void", ctype="None")])]))
    stored = spark.createDataFrame([(4, "sale"), (5, "VISA")], S.TYPE_TABLE)
    found = normalize.lookup_type(ok, name_col, stored, "id")
    assert "hashpartitioning(spelling" not in plan(found)
    expected = 4 if name_col == "transaction_type" else 5
    assert sorted((x.record_id, x.id) for x in found.collect() if x.id) == [(1, expected), (2, expected)]


def test_unique_records_are_not_grouped_by_text(spark):
    twice = [sent(name=None), sent(name=None), sent(ref="2"), sent(ref="2"), sent(ref="2")]
    # The same values, null in another field: these share a hash but are not equal.
    crossed = [sent(ref="3", ttype=None, ctype="Void"), sent(ref="3", ttype="Void", ctype=None)]
    _, records = feed(spark, [(1, DEFAULT_HEADER, twice + crossed), (2, DEFAULT_HEADER, [sent(ref="2")])])
    found = profile.repeated_records(records)
    assert "LeftSemi" in plan(found)
    assert sorted(tuple(x) for x in found.collect()) == [(1, 1, 2), (1, 3, 3)]
