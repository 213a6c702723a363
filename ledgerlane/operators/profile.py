"""Profiles of the received feed: per-file counts, copies, lateness, lags, names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions import fields as FX
from ledgerlane.operators.ids import number_in_order
from ledgerlane.operators.validate import with_status
from ledgerlane.session import materialize
from ledgerlane.operators.validate import CHECKED_RECORDS_SQL as _CHECKED


def file_summary(files: DataFrame, records: DataFrame) -> DataFrame:
    """Records, valid records, batches, merchants and net amount of every file."""
    st = with_status(files, records)
    ok = F.col("status") == S.OK
    st = st.withColumn("_amt", F.when(ok, FX.parse_amount("amount")))
    st = st.withColumn("_mid", F.when(ok, FX.parse_merchant_id("merchant_id")))
    st = st.withColumn("_batch", F.when(ok, F.struct(FX.parse_date("batch_date"), "batch_ref_num", "_mid")))
    per = st.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok).alias("ok_records"),
        F.count_distinct("_batch").alias("batches"),
        F.count_distinct("_mid").alias("merchants"),
        F.sum("_amt").cast("decimal(28,2)").alias("total"),
    )
    return files.select("file_id").join(per, "file_id", "left").select(
        "file_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "ok_records", "batches", "merchants")],
        F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total"),
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Groups of two or more identical records within one file.

    Most records are unique, and grouping them by their text would hold all of it in memory. So records
    are first counted by a hash, and only those that share one are compared by text.
    """
    hashed = records.withColumn("_hash", F.xxhash64(*S.FIELDS))
    shared = hashed.groupBy("file_id", "_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    # Compared null-safe, as grouping does: a record's file may be unknown.
    same = F.col("r.file_id").eqNullSafe(F.col("s.file_id")) & (F.col("r._hash") == F.col("s._hash"))
    return (
        hashed.alias("r").join(shared.alias("s"), same, "left_semi")
        .groupBy("file_id", *S.FIELDS)
        .agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("file_id", "first_record_id", "copies")
    )


def duplicate_files(records: DataFrame) -> DataFrame:
    """Files whose records repeat an earlier file's records exactly, in any order."""
    return copied_files(records, "file_id", list(S.FIELDS))


def copied_files(rows: DataFrame, file: str, values: list[str]) -> DataFrame:
    """``file, original`` of each file whose rows equal an earlier file's in the text columns ``values``.

    Every file gets an order-independent multiset signature (row count and sums
    of three 32-bit hashes of each row); files with equal signatures are
    candidates, and each candidate is then compared exactly, row group by row
    group, with the smallest file of its signature only, so no pairs are built.
    """
    # Non-null text that still tells null from every value.
    encoded = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")).alias(f"_e{i}") for i, c in enumerate(values)]
    enc = rows.select(file, *encoded)
    ecols = enc.columns[1:]
    h = F.xxhash64(*ecols)
    sig = materialize(
        enc.withColumn("_h1", F.pmod(h, F.lit(4294967296)))
        .withColumn("_h2", F.pmod(F.shiftrightunsigned(h, 32), F.lit(4294967296)))
        .withColumn("_h3", F.pmod(F.hash(*ecols).cast("bigint"), F.lit(4294967296)))
        .groupBy(file)
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("_h1").alias("s1"), F.sum("_h2").alias("s2"),
            F.sum("_h3").alias("s3"),
        )
    )
    first = sig.groupBy("n", "s1", "s2", "s3").agg(F.min(file).alias("original"))
    cands = sig.join(first, ["n", "s1", "s2", "s3"]).where(F.col(file) > F.col("original")).select(file, "original")
    groups = enc.groupBy(file, *ecols).agg(F.count(F.lit(1)).alias("c"))
    mine = groups.join(cands, file)
    theirs = groups.withColumnRenamed(file, "original").withColumnRenamed("c", "oc")
    agree = (
        mine.join(theirs, ["original", *ecols], "left")
        .groupBy(file, "original")
        .agg(F.count_if(F.col("oc").isNull() | (F.col("oc") != F.col("c"))).alias("bad"))
    )
    return agree.where(F.col("bad") == 0).select(file, "original")


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived after at least one file produced later (larger file_id).

    ``overtaken_by`` counts the files with a larger id that arrived strictly
    earlier. The count is an inversion count, computed as in merge sort: files
    are numbered 0..n-1 by id, and at each level of the binary split each file
    in a left half counts the right-half files that arrived before it. All
    levels run in one window pass partitioned by (level, block), so the work is
    n log n rows spread over many tasks rather than n^2 pairs.
    """
    base = materialize(
        number_in_order(files.select("file_id", "arrived_at"), "file_id", 0, "pos")
    )
    n = base.count()
    levels = max(1, (n - 1).bit_length())
    lv = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    rows = base.select("file_id", "arrived_at", "pos", lv).withColumn(
        "block", F.expr("shiftright(pos, level + 1)")
    ).withColumn("right", F.expr("(shiftright(pos, level) & 1) = 1"))
    counted = rows.withColumn("_t", F.unix_micros("arrived_at")).withColumn(
        "earlier_right", F.sum(F.col("right").cast("int")).over(
            Window.partitionBy("level", "block").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
        )
    )
    per = (
        counted.where(~F.col("right"))
        .groupBy("file_id", "arrived_at")
        .agg(F.sum(F.coalesce("earlier_right", F.lit(0))).cast("bigint").alias("overtaken_by"))
    )
    return per.where(F.col("overtaken_by") > 0)


def settlement_lag(ok: DataFrame) -> DataFrame:
    """Valid records per number of days between transaction date and batch date."""
    return ok.groupBy(F.datediff("bdate", "tdate").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("records")
    )


def merchant_name_variants(ok: DataFrame) -> DataFrame:
    """Merchant ids arriving under two or more exact names, with the name kept."""
    name = FX.empty_if_null("merchant_name")
    return (
        ok.groupBy(F.col("mid").alias("merchant_id"))
        .agg(F.count_distinct(name).alias("names"), F.min_by(name, "record_id").alias("first_name"))
        .where(F.col("names") >= 2)
    )


# Reference SQL (DuckDB) of the feed profiles; CTEs ``checked`` and ``ok`` come
# from the validation SQL.

FILE_PROFILE_SQL = _CHECKED + """
SELECT f.file_id,
  CAST(coalesce(p.records, 0) AS BIGINT) AS records, CAST(coalesce(p.ok_records, 0) AS BIGINT) AS ok_records,
  CAST(coalesce(p.batches, 0) AS BIGINT) AS batches, CAST(coalesce(p.merchants, 0) AS BIGINT) AS merchants,
  CAST(coalesce(p.total, 0) AS DECIMAL(28, 2)) AS total
FROM feed_files f LEFT JOIN (
  SELECT c.file_id, count(*) AS records, count(o.record_id) AS ok_records,
         count(DISTINCT CASE WHEN o.record_id IS NOT NULL THEN (o.bdate, o.batch_ref_num, o.mid) END) AS batches,
         count(DISTINCT o.mid) AS merchants, sum(o.amt) AS total
  FROM checked c LEFT JOIN ok o USING (record_id)
  GROUP BY c.file_id
) p USING (file_id)
"""

REPEATED_RECORDS_SQL = """
SELECT file_id, min(record_id) AS first_record_id, count(*) AS copies
FROM feed_records
GROUP BY file_id, merchant_id, merchant_name, batch_date, batch_ref_num, transaction_date,
         transaction_type, card_type, card_number, amount
HAVING count(*) >= 2
"""

COPIED_FILES_SQL = """
WITH g AS (
  SELECT file_id, merchant_id, merchant_name, batch_date, batch_ref_num, transaction_date,
         transaction_type, card_type, card_number, amount, count(*) AS c
  FROM feed_records
  GROUP BY ALL
), sizes AS (SELECT file_id, count(*) AS groups FROM g GROUP BY file_id),
pairs AS (
  SELECT a.file_id AS file_id, b.file_id AS other, count(*) AS same
  FROM g a JOIN g b
    ON a.file_id > b.file_id AND a.c = b.c
   AND a.merchant_id IS NOT DISTINCT FROM b.merchant_id AND a.merchant_name IS NOT DISTINCT FROM b.merchant_name
   AND a.batch_date IS NOT DISTINCT FROM b.batch_date AND a.batch_ref_num IS NOT DISTINCT FROM b.batch_ref_num
   AND a.transaction_date IS NOT DISTINCT FROM b.transaction_date
   AND a.transaction_type IS NOT DISTINCT FROM b.transaction_type
   AND a.card_type IS NOT DISTINCT FROM b.card_type AND a.card_number IS NOT DISTINCT FROM b.card_number
   AND a.amount IS NOT DISTINCT FROM b.amount
  GROUP BY a.file_id, b.file_id
)
SELECT p.file_id, min(p.other) AS original
FROM pairs p JOIN sizes sa ON sa.file_id = p.file_id JOIN sizes sb ON sb.file_id = p.other
WHERE p.same = sa.groups AND p.same = sb.groups
GROUP BY p.file_id
"""

OVERTAKEN_FILES_SQL = """
SELECT a.file_id, CAST(timezone('UTC', a.arrived_at) AS TIMESTAMP) AS arrived_at, count(*) AS overtaken_by
FROM feed_files a JOIN feed_files b ON b.file_id > a.file_id AND b.arrived_at < a.arrived_at
GROUP BY a.file_id, a.arrived_at
"""

LAG_DISTRIBUTION_SQL = _CHECKED + """
SELECT CAST(date_diff('day', tdate, bdate) AS INTEGER) AS lag_days, count(*) AS records FROM ok GROUP BY 1
"""

NAME_VARIANTS_SQL = _CHECKED + """
SELECT mid AS merchant_id, count(DISTINCT coalesce(merchant_name, '')) AS names,
       arg_min(coalesce(merchant_name, ''), record_id) AS first_name
FROM ok GROUP BY mid HAVING count(DISTINCT coalesce(merchant_name, '')) >= 2
"""
