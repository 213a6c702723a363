"""Runnable jobs over a folder of settlement tables.

Each job takes a session and the folder holding the feed tables
(``feed_files``, ``feed_records``, ``raw_lines``) and the current store
(``store_merchants``, ``store_batches``, ``store_card_types``,
``store_txn_types``, ``store_txns``), and returns a DataFrame. Jobs that write
(imports, rewrites, exports) put their output in a fresh folder under
``spark.checkpoint.dir`` and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from ledgerlane import schema as S
from ledgerlane.functions.fields import record_status
from ledgerlane.operators import constraints as C
from ledgerlane.operators import headers as H
from ledgerlane.operators import integrity as I
from ledgerlane.operators import normalize as N
from ledgerlane.operators import profile as P
from ledgerlane.operators import refunds as RF
from ledgerlane.operators import renumbered as RN
from ledgerlane.operators import replay as R
from ledgerlane.operators import similar_names as SN
from ledgerlane.operators import validate as V
from ledgerlane.operators.validate import with_status
from ledgerlane.plans import maintenance as M
from ledgerlane.plans import reports as RP
from ledgerlane.plans import retry as RT
from ledgerlane.plans.csv_import import checked_records, import_csv_lines
from ledgerlane.plans.daily_totals import read_totals, refresh_totals, write_totals
from ledgerlane.plans.importer import run_import
from ledgerlane.plans.reload import reload_partial_batches as reload_batches
from ledgerlane.session import materialize, new_work_dir
from ledgerlane.sources import csv_text
from ledgerlane.sources.feed import (
    read_feed_files,
    read_feed_records,
    read_partner_lines,
    read_raw_lines,
    read_staged_records,
)
from ledgerlane.sources.generate import generate_feed as generated_feed
from ledgerlane.sources.store import Store, empty_store, given_store
from ledgerlane.streaming import feed_stream as FS
from ledgerlane.streaming.arrivals import lay_out_feed, lay_out_lines

RESULT_COLUMNS = [f.name for f in S.IMPORT_RESULT.fields]


def _staged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_feed_files(spark, tables_dir)
    records = read_feed_records(spark, tables_dir)
    return with_status(files, records).withColumn("ord", F.col("record_id"))


def import_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the whole feed into a new, empty store; one result row per record."""
    store = empty_store(spark, new_work_dir(spark, "import_feed"))
    res = run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"])
    return res.select(*RESULT_COLUMNS)


def resume_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the feed on top of the existing store, skipping replayed batches."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "resume_import"))
    res = run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"])
    return res.select(*RESULT_COLUMNS)


def retry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the import, then repair the records that it rejected and load them into their batches."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "retry_rejects"))
    run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"])
    return RT.retry_rejects(store, "feed", ["record_id"]).select(*RESULT_COLUMNS)


def import_continue_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`resume_import`, but the last stored batch is continued, not skipped."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "import_continue_last"))
    res = run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"], continue_last=True)
    return res.select(*RESULT_COLUMNS)


# Report parameters of the standard runs.
HOT_MERCHANT = 731905246618402917
MERCHANT_RANGE = (dt.date(2024, 1, 1), dt.date(2025, 6, 30))
TOP_RANGE = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
UPDATED_TOP_RANGE = (dt.date(2025, 6, 1), dt.date(2025, 12, 31))
# Buckets by batch of a store copy; one task joins one bucket.
BUCKETS = 64
# Mapping of a sender that writes the amount header in lower case.
LOWERCASE_AMOUNT_MAPPING = {**S.DEFAULT_MAPPING, "amount": "Transaction amount"}
# Header names of the partners' clearing files.
PARTNER_MAPPING = {
    "merchant_id": "MID", "merchant_name": "DBA Name", "batch_date": "Settle Date", "batch_ref_num": "Settle Ref",
    "transaction_date": "Auth Date", "transaction_type": "Entry", "card_type": "Brand", "card_number": "PAN",
    "amount": "Net Amount",
}


def _feed(spark, tables_dir):
    return read_feed_files(spark, tables_dir), read_feed_records(spark, tables_dir)


def _ok(spark, tables_dir):
    return V.ok_records(*_feed(spark, tables_dir))


def _store(spark, tables_dir):
    return given_store(spark, tables_dir).tables()


def _view(spark, tables_dir):
    return RP.settlement_view(_store(spark, tables_dir))


# --- feed files and records ----------------------------------------------------

def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of raw CSV feed files, fields taken by default header name."""
    return csv_text.scan_records(read_raw_lines(spark, tables_dir))


def header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.header_status(read_feed_files(spark, tables_dir))


def custom_mapping_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.header_status(read_feed_files(spark, tables_dir), LOWERCASE_AMOUNT_MAPPING)


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.column_positions(read_feed_files(spark, tables_dir))


def cast_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.cast_fields(read_feed_records(spark, tables_dir))


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every record; the rejected ones are also written to a quarantine folder."""
    return V.write_checked(V.with_status(*_feed(spark, tables_dir)), new_work_dir(spark, "validate_rows"))


def validate_rows_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`validate_rows`, with shorter type names allowed."""
    checked = V.with_status(*_feed(spark, tables_dir), strict=True)
    return V.write_checked(checked, new_work_dir(spark, "validate_rows_strict"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.reject_summary(*_feed(spark, tables_dir))


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.file_summary(*_feed(spark, tables_dir))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeated_records(read_feed_records(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_files(read_feed_records(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_files(read_feed_files(spark, tables_dir))


def settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.settlement_lag(_ok(spark, tables_dir))


def merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.merchant_name_variants(_ok(spark, tables_dir))


# --- normalization pieces --------------------------------------------------------

def extract_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_merchants(_ok(spark, tables_dir))


def merge_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and new merchants; only the new ones are appended to the store."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "merge_merchants"))
    merged = materialize(N.merge_merchants(_ok(spark, tables_dir), store.table("merchants")))
    load = store.open_load("feed merchants")
    store.write_load("merchants", load, merged.where("is_new"))
    store.finish_load(load)
    return merged


def extract_card_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_types(_ok(spark, tables_dir), "card_type")


def extract_transaction_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_types(_ok(spark, tables_dir), "transaction_type")


def new_type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _store(spark, tables_dir)
    return N.new_type_names(_ok(spark, tables_dir), st["card_types"], st["transaction_types"])


def card_type_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.card_type_spellings(_ok(spark, tables_dir))


def extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_batches(_ok(spark, tables_dir))


def batch_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.batch_fingerprints(_ok(spark, tables_dir))


def lookup_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.lookup_type(_ok(spark, tables_dir), "card_type", _store(spark, tables_dir)["card_types"], "card_type_id")


def lookup_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.lookup_type(
        _ok(spark, tables_dir), "transaction_type", _store(spark, tables_dir)["transaction_types"], "type_id"
    )


def lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.lookup_batch(_ok(spark, tables_dir), _store(spark, tables_dir)["batches"])


def detect_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _store(spark, tables_dir)
    return R.detect_replay(_ok(spark, tables_dir), st["batches"], st["transactions"])


def batch_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.batch_key_conflicts(_ok(spark, tables_dir), _store(spark, tables_dir)["batches"])


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _store(spark, tables_dir)
    return R.batch_reconciliation(_ok(spark, tables_dir), st["batches"], st["transactions"])


# --- the newest feed against the store ---------------------------------------------

def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored or staged refund with the sale that it reverses."""
    rows = RF.all_transactions(_store(spark, tables_dir), read_staged_records(spark, tables_dir))
    return RF.match_refunds(rows)


def renumbered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches whose transactions are stored under another batch key."""
    st = _store(spark, tables_dir)
    return RN.renumbered_batches(read_staged_records(spark, tables_dir), st["batches"], st["transactions"])


def similar_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of stored and staged merchants that differ by one typing error."""
    return SN.similar_merchants(_store(spark, tables_dir)["merchants"], read_staged_records(spark, tables_dir))


# --- imports ------------------------------------------------------------------

def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file and outcome, the records of one resumed import."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "import_summary"))
    res = run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id", "file_id"])
    return res.groupBy("file_id", "status").agg(F.count(F.lit(1)).alias("records"))


def generate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import a synthetic feed with as many records as the real one into a new store; rows per table."""
    n = read_feed_records(spark, tables_dir).count()
    store = empty_store(spark, new_work_dir(spark, "generate_feed"))
    records = generated_feed(spark, n).withColumns({"status": record_status(), "ord": F.col("record_id")})
    run_import(records, store, f"{n} synthetic records", ["record_id"])
    return I.table_rows(store.tables(), "rows", names=False)


def updated_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the import, then rank merchants over the updated store."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "updated_top_merchants"))
    run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"])
    return RP.top_merchants(RP.settlement_view(store.tables()), *UPDATED_TOP_RANGE)


def import_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw CSV files, check headers and import their records into a new store."""
    store = empty_store(spark, new_work_dir(spark, "import_csv_files"))
    res = import_csv_lines(read_raw_lines(spark, tables_dir), store, "csv files")
    return res.select("file_name", "line_no", *RESULT_COLUMNS[1:])


def import_partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the CSV files of partners, who use header names of their own, into the existing store."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "import_partner_files"))
    lines = read_partner_lines(spark, tables_dir)
    res = import_csv_lines(lines, store, "partner files", PARTNER_MAPPING, header_first=True)
    return res.select(F.col("line_no").alias("line_id"), "file_name", *RESULT_COLUMNS[1:])


def refresh_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily totals of the store, import the feed and bring the totals up to date from its transactions."""
    root = new_work_dir(spark, "refresh_daily_totals")
    store = given_store(spark, tables_dir, f"{root}/store")
    write_totals(store, f"{root}/totals")
    run_import(_staged_feed(spark, tables_dir), store, "feed", ["record_id"])
    before = refresh_totals(store, f"{root}/totals")
    return read_totals(store, f"{root}/totals").select(
        "merchant_id", "transaction_date", "card_type", "txn_count", "total",
        F.coalesce(F.col("changed_by") > before, F.lit(False)).alias("changed"),
    )


def reload_partial_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the partly stored batches again from partners' files, into a new copy of the store."""
    lines = read_partner_lines(spark, tables_dir)
    copies = P.copied_files(lines, "file_name", ["file_line", "text"])
    lines = lines.join(copies, "file_name", "left_anti")
    done = reload_batches(checked_records(lines, PARTNER_MAPPING, header_first=True), _store(spark, tables_dir))
    M.write_store(done.tables, new_work_dir(spark, "reload_partial_batches"))
    return done.stored.select(F.col("line_no").alias("line_id"), "batch_id", "transaction_id", "type_id", "card_type_id")


def import_twice_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the feed into the store twice; the rows that each run added to every table."""
    store = given_store(spark, tables_dir, new_work_dir(spark, "import_twice"))
    counts = I.table_rows(store.tables(), "rows_before")
    for feed, rows in (("feed", "rows_first"), ("feed sent again", "rows_second")):
        run_import(_staged_feed(spark, tables_dir), store, feed, ["record_id"])
        counts = counts.join(I.table_rows(store.tables(), rows), "table")
    return counts.select(
        "table", "rows_before",
        (F.col("rows_first") - F.col("rows_before")).alias("first_added"),
        (F.col("rows_second") - F.col("rows_first")).alias("second_added"),
    )


# --- streams over the received files, replayed in order of arrival ---------------------

def _replayed(spark, tables_dir, job):
    work, (files, records) = new_work_dir(spark, job), _feed(spark, tables_dir)
    return work, files, *lay_out_feed(files, records, f"{work}/landing")


def stream_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the feed into the store, one arriving file after another."""
    work, files, records, _ = _replayed(spark, tables_dir, "stream_import")
    return FS.stream_import(spark, records, files, given_store(spark, tables_dir, f"{work}/store"), f"{work}/checkpoint")


def stream_partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import partners' CSV files into the store, one arriving file after another."""
    work = new_work_dir(spark, "stream_partner_files")
    lines = read_partner_lines(spark, tables_dir)
    drops = lay_out_lines(lines, f"{work}/landing")
    store = given_store(spark, tables_dir, f"{work}/store")
    found = FS.stream_csv_files(spark, f"{work}/landing/drop=*", store, f"{work}/checkpoint", PARTNER_MAPPING)
    drop = F.regexp_extract("file_name", "/drop=([0-9]+)/", 1).cast("int").alias("drop")
    return (
        found.select(drop, F.col("line_no").alias("file_line"), "status").join(drops, "drop")
        .join(lines.select("file_name", "file_line", "line_no"), ["file_name", "file_line"])
        .select(F.col("line_no").alias("line_id"), "file_name", "status")
    )


def stream_merchant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of valid records per merchant."""
    work, files, records, _ = _replayed(spark, tables_dir, "stream_merchant_totals")
    return FS.stream_merchant_totals(spark, records, files, f"{work}/totals", f"{work}/checkpoint")


def arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and records that arrived on each day."""
    work, _, _, about = _replayed(spark, tables_dir, "arrivals_by_day")
    return FS.arrivals_by_day(spark, about, f"{work}/arrivals", f"{work}/checkpoint")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records with their reason."""
    work, files, records, _ = _replayed(spark, tables_dir, "stream_quarantine")
    return FS.stream_quarantine(spark, records, files, f"{work}/quarantine", f"{work}/checkpoint")


def closed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each batch once no record of it has come for seven days."""
    work, files, records, _ = _replayed(spark, tables_dir, "closed_batches")
    return FS.closed_batches(spark, records, files, f"{work}/closed", f"{work}/checkpoint")


# --- store reports ---------------------------------------------------------------

def settlement_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir)


def bucketed_settlement_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settlement view over a copy of the store in buckets by batch."""
    root = new_work_dir(spark, "by_batch")
    name = root.rpartition("/")[2].replace("-", "_")
    return RP.bucketed_view(M.write_by_batch(_store(spark, tables_dir), root, name, BUCKETS))


def merchant_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.merchant_statements(_view(spark, tables_dir))


def _first_batch(spark, tables_dir):
    key = RP.first_batch_key(_store(spark, tables_dir))
    if key is None:
        raise ValueError("the store holds no batch")
    return key


def batch_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the first stored batch (smallest id)."""
    return RP.batch_transactions(_view(spark, tables_dir), *_first_batch(spark, tables_dir))


def batch_card_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.batch_card_summary(_view(spark, tables_dir), *_first_batch(spark, tables_dir))


def merchant_card_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.merchant_card_summary(_view(spark, tables_dir), HOT_MERCHANT, *MERCHANT_RANGE)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_merchants(_view(spark, tables_dir), *TOP_RANGE)


def last_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.last_batch(_store(spark, tables_dir)["batches"])


def batch_card_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.batch_card_summary_all(_view(spark, tables_dir))


def merchant_card_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.merchant_card_summary_all(_view(spark, tables_dir), *MERCHANT_RANGE)


def batch_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.batch_listing(_store(spark, tables_dir))


def daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_settlement(_view(spark, tables_dir))


def top_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_merchants_by_month(_view(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.refund_summary(_view(spark, tables_dir))


def merchant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.merchant_activity(_view(spark, tables_dir))


def card_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.card_mix_by_month(_view(spark, tables_dir))


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_cards(_view(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_amount_quantiles(_view(spark, tables_dir))


# --- integrity and maintenance ------------------------------------------------------

def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_keys(_store(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_references(_store(spark, tables_dir))


def enforce_store_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the store without the rows that break a rule, which go to a quarantine; counts of these."""
    root = new_work_dir(spark, "enforce_store_constraints")
    enforced = C.enforce_constraints(_store(spark, tables_dir))
    M.write_store(enforced.accepted, root)
    for name, rows in enforced.refused.items():
        rows.write.parquet(f"{root}/quarantine/{name}")
    return C.refused_rows({n: spark.read.parquet(f"{root}/quarantine/{n}") for n in enforced.refused})


def orphan_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _store(spark, tables_dir)
    return I.orphan_batches(st["batches"], st["transactions"])


def merchants_without_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _store(spark, tables_dir)
    return I.merchants_without_batches(st["merchants"], st["batches"])


def _written_delete(spark, before, after, job):
    root = new_work_dir(spark, job)
    M.write_store(after, root)
    return I.removed_rows(before, Store(spark, base={n: [f"{root}/{n}"] for n in S.STORE_TABLES}).tables())


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the busiest merchant with its batches and transactions into a new store copy."""
    before = _store(spark, tables_dir)
    return _written_delete(spark, before, I.cascade_delete(before, HOT_MERCHANT), "cascade_delete")


def cascade_delete_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the last batch, a card type or a transaction type with its transactions, each into a new store copy."""
    before = _store(spark, tables_dir)
    last = before["batches"].agg(F.max("id")).first()[0]
    deletes = {
        "batch": ("batches", F.col("id") == F.lit(last)),
        "card_type": ("card_types", F.col("name") == "Visa"),
        "transaction_type": ("transaction_types", F.col("name") == "Refund"),
    }
    counts = [
        _written_delete(spark, before, I.delete_parents(before, name, gone), f"delete_{deleted}")
        .select(F.lit(deleted).alias("deleted"), "*")
        for deleted, (name, gone) in deletes.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def rewrite_txns_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite stored transactions partitioned by date; rows per date of the new folder."""
    target = new_work_dir(spark, "txns_by_date")
    written = M.rewrite_by_date(_store(spark, tables_dir)["transactions"], target)
    return written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def export_store_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store back out as one CRLF CSV feed; returns its numbered lines."""
    root = new_work_dir(spark, "export_store_feed")
    lines = M.feed_lines(_view(spark, tables_dir))
    lines.write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    M.write_feed_csv(lines, f"{root}/csv")
    return lines
