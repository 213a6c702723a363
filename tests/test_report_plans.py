"""Filters of the reports reach the scans of the store."""

import datetime as dt
import re

import pytest

from ledgerlane.plans import maintenance, reports
from ledgerlane.sources.store import given_store


def pushed_filters(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "FileScan" in x and table in x]
    return " ".join(re.search(r"PushedFilters: \[(.*?)\]", x)[1] for x in scans)


@pytest.fixture
def whole_plans(spark):
    """Plans without abbreviated filters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_batch_filter_reaches_the_batch_scan(spark, data_dir, whole_plans):
    view = reports.settlement_view(given_store(spark, f"{data_dir}/sf0.001").tables())
    found = pushed_filters(reports.batch_transactions(view, 42, dt.date(2024, 5, 1), "0007"), "store_batches")
    assert all(f"EqualTo({name}," in found for name in ("merchant_id", "date", "ref_num"))


def test_joining_buckets_of_batches_moves_no_rows(spark, data_dir, work):
    store = maintenance.write_by_batch(given_store(spark, f"{data_dir}/sf0.001").tables(), work, "bucketed_copy", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store["transactions"].join(store["batches"], "batch_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        view = reports.bucketed_view(store)._jdf.queryExecution().executedPlan().toString()
        assert not [x for x in view.splitlines() if "Exchange" in x and "(batch_id" in x]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
