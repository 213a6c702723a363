"""Feed-level extracts and lookups: merchants, types and batches of valid records.

Inputs are valid records as produced by ``validate.ok_records`` (typed key
columns ``mid``, ``bdate``, ``tdate``, ``amt`` and feed order ``record_id``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import fields as FX
from ledgerlane.operators.ids import number_in_order
from ledgerlane.session import materialize
from ledgerlane.operators.validate import CHECKED_RECORDS_SQL as _CHECKED

KEY = ["bdate", "batch_ref_num", "mid"]
PAIR = ["bdate", "batch_ref_num"]


def first_names(records: DataFrame, order_col: str) -> DataFrame:
    """One row per merchant id with the name of its first record.

    Records are first reduced by hash to their distinct names, since picking a
    text by order sorts its input.
    """
    names = records.groupBy(F.col("mid").alias("id"), FX.empty_if_null("merchant_name").alias("name")).agg(
        F.min(order_col).alias("first_ord")
    )
    return names.groupBy("id").agg(F.min_by("name", "first_ord").alias("name"))


def extract_merchants(ok: DataFrame) -> DataFrame:
    """One row per merchant id; the name of its first record in feed order wins."""
    return first_names(ok, "record_id")


def stored_merchant_names(merchants: DataFrame) -> DataFrame:
    """One row per stored merchant id: its smallest non-null stored name."""
    return merchants.groupBy("id").agg(F.min("name").alias("name"))


def merge_merchants(ok: DataFrame, merchants: DataFrame) -> DataFrame:
    """Stored merchants unchanged, plus new feed merchants with their first name."""
    stored = stored_merchant_names(merchants).withColumn("is_new", F.lit(False))
    new = (
        extract_merchants(ok)
        .join(stored.select("id"), "id", "left_anti")
        .withColumn("is_new", F.lit(True))
    )
    return stored.unionByName(new)


def type_groups(ok: DataFrame, name_col: str) -> DataFrame:
    """Type names grouped under the type collation: key, first spelling, first record."""
    spellings = ok.groupBy(FX.empty_if_null(name_col).alias("spelling")).agg(F.min("record_id").alias("first_ord"))
    return spellings.groupBy(FX.type_key("spelling").alias("k")).agg(
        F.min_by("spelling", "first_ord").alias("name"), F.min("first_ord").alias("first_ord")
    )


def extract_types(ok: DataFrame, name_col: str) -> DataFrame:
    """Distinct type names in first-seen order with ids 1, 2, ..."""
    groups = materialize(type_groups(ok, name_col))
    return number_in_order(groups, "first_ord", 1, "id").select("id", "name")


def stored_type_keys(stored: DataFrame) -> DataFrame:
    return stored.groupBy(FX.type_key("name").alias("k")).agg(F.min("id").alias("stored_id"))


def new_type_names(ok: DataFrame, card_types: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Feed type names the store lacks, with the ids they will get."""
    out = []
    for kind, col, stored in (("card_type", "card_type", card_types), ("transaction_type", "transaction_type", txn_types)):
        start = (stored.agg(F.max("id")).first()[0] or 0) + 1
        groups = materialize(type_groups(ok, col).join(stored_type_keys(stored), "k", "left_anti"))
        out.append(
            number_in_order(groups, "first_ord", start, "id").select(F.lit(kind).alias("kind"), "id", "name")
        )
    return out[0].unionByName(out[1])


def card_type_spellings(ok: DataFrame) -> DataFrame:
    """Each exact card type spelling with the canonical spelling of its group."""
    spell = ok.groupBy(FX.empty_if_null("card_type").alias("spelling")).agg(
        F.count(F.lit(1)).alias("records"), F.min("record_id").alias("first_ord")
    )
    keyed = spell.withColumn("k", FX.type_key("spelling"))
    canon = keyed.groupBy("k").agg(F.min_by("spelling", "first_ord").alias("canonical"))
    return keyed.join(canon, "k").select("spelling", "canonical", "records")


def lookup_type(ok: DataFrame, name_col: str, stored: DataFrame, out: str) -> DataFrame:
    """Stored type id of each valid record's type name (null when none matches).

    The spellings that match are written first. Spark then knows how few they are and sends them to
    the records; shuffled by name, all records of the commonest type would meet in one task.
    """
    names = ok.select("record_id", FX.empty_if_null(name_col).alias("spelling"))
    ids = materialize(
        names.select("spelling").distinct()
        .withColumn("k", FX.type_key("spelling"))
        .join(stored_type_keys(stored), "k")
        .select("spelling", F.col("stored_id").alias(out))
    )
    return names.join(ids, "spelling", "left").select("record_id", out)


def stored_batch_ids(batches: DataFrame) -> DataFrame:
    """Smallest stored id per batch key, under the feed's key column names."""
    return batches.groupBy(
        F.col("date").alias("bdate"), F.col("ref_num").alias("batch_ref_num"), F.col("merchant_id").alias("mid")
    ).agg(F.min("id").alias("batch_id"))


def lookup_batch(ok: DataFrame, batches: DataFrame) -> DataFrame:
    return ok.select("record_id", *KEY).join(stored_batch_ids(batches), KEY, "left").select("record_id", "batch_id")


def feed_batches(ok: DataFrame) -> DataFrame:
    """One row per feed batch key: first record and record count (partial aggregation)."""
    return ok.groupBy(*KEY).agg(F.min("record_id").alias("first_ord"), F.count(F.lit(1)).alias("records"))


def extract_batches(ok: DataFrame) -> DataFrame:
    """Feed batches in first-seen order; each (date, reference) pair kept for its first merchant."""
    fb = feed_batches(ok)
    owners = fb.groupBy(*PAIR).agg(F.min_by("mid", "first_ord").alias("owner"))
    kept = materialize(fb.join(owners, PAIR).where(F.col("mid") == F.col("owner")))
    return number_in_order(kept, "first_ord", 1, "id").select(
        "id", F.col("bdate").alias("date"), F.col("batch_ref_num").alias("ref_num"),
        F.col("mid").alias("merchant_id"), "records",
    )


def batch_fingerprints(ok: DataFrame) -> DataFrame:
    return ok.select(*KEY).distinct().select(
        F.col("bdate").alias("batch_date"), "batch_ref_num", F.col("mid").alias("merchant_id"),
        FX.batch_fingerprint("bdate", "batch_ref_num", "mid").alias("fingerprint"),
    )


# Reference SQL (DuckDB) of the feed extracts that need no type matching.

FIRST_MERCHANT_NAMES_SQL = _CHECKED + """
SELECT mid AS id, arg_min(coalesce(merchant_name, ''), record_id) AS name FROM ok GROUP BY mid
"""

MERGED_MERCHANTS_SQL = _CHECKED + """
, stored AS (SELECT id, min(name) AS name FROM store_merchants GROUP BY id)
SELECT id, name, false AS is_new FROM stored
UNION ALL
SELECT mid AS id, arg_min(coalesce(merchant_name, ''), record_id) AS name, true AS is_new
FROM ok WHERE mid NOT IN (SELECT id FROM stored) GROUP BY mid
"""

NUMBERED_FEED_BATCHES_SQL = _CHECKED + """
, fb AS (SELECT bdate, batch_ref_num, mid, min(record_id) AS first_ord, count(*) AS records
         FROM ok GROUP BY ALL),
owners AS (SELECT bdate, batch_ref_num, arg_min(mid, first_ord) AS owner FROM fb GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_ord) AS BIGINT) AS id, fb.bdate AS date,
       fb.batch_ref_num AS ref_num, fb.mid AS merchant_id, fb.records
FROM fb JOIN owners USING (bdate, batch_ref_num) WHERE fb.mid = owners.owner
"""

STORED_BATCH_OF_RECORD_SQL = _CHECKED + """
, sb AS (SELECT date, ref_num, merchant_id, min(id) AS batch_id FROM store_batches GROUP BY ALL)
SELECT ok.record_id, sb.batch_id
FROM ok LEFT JOIN sb ON sb.date = ok.bdate AND sb.ref_num = ok.batch_ref_num AND sb.merchant_id = ok.mid
"""
