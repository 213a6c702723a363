"""Feed batches compared with the store: replays, key conflicts, reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.operators.normalize import KEY, PAIR, feed_batches
from ledgerlane.operators.validate import CHECKED_RECORDS_SQL as _CHECKED


def _batches_with_txns(batches: DataFrame, txns: DataFrame) -> DataFrame:
    used = txns.select(F.col("batch_id").alias("id")).distinct()
    return batches.join(used, "id", "left_semi")


def detect_replay(ok: DataFrame, batches: DataFrame, txns: DataFrame) -> DataFrame:
    """Feed batches the store already holds with transactions."""
    loaded = _batches_with_txns(batches, txns).groupBy(
        F.col("date").alias("bdate"), F.col("ref_num").alias("batch_ref_num"), F.col("merchant_id").alias("mid")
    ).agg(F.min("id").alias("batch_id"))
    return feed_batches(ok).join(loaded, KEY).select(
        F.col("bdate").alias("batch_date"), "batch_ref_num", F.col("mid").alias("merchant_id"),
        "batch_id", F.col("records").alias("feed_records"),
    )


def batch_key_conflicts(ok: DataFrame, batches: DataFrame) -> DataFrame:
    """(date, reference) pairs used by two or more merchants in the store and the feed."""
    stored = batches.select(
        F.col("date").alias("bdate"), F.col("ref_num").alias("batch_ref_num"),
        F.col("merchant_id").alias("mid"), F.col("id").alias("sid"),
    )
    stored_owner = stored.groupBy(*PAIR).agg(F.min_by("mid", "sid").alias("stored_owner"))
    fb = feed_batches(ok)
    feed_owner = fb.groupBy(*PAIR).agg(F.min_by("mid", "first_ord").alias("feed_owner"))
    users = stored.select(*PAIR, "mid").unionByName(fb.select(*PAIR, "mid")).distinct()
    counts = users.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("merchants")).where(F.col("merchants") >= 2)
    pairs = (
        counts.join(stored_owner, PAIR, "left")
        .join(feed_owner, PAIR, "left")
        .withColumn("owner", F.coalesce("stored_owner", "feed_owner"))
    )
    rejected = (
        fb.join(pairs.select(*PAIR, "owner"), PAIR)
        .where(F.col("mid") != F.col("owner"))
        .groupBy(*PAIR)
        .agg(F.sum("records").alias("rejected_records"))
    )
    return pairs.join(rejected, PAIR, "left").select(
        F.col("bdate").alias("date"), F.col("batch_ref_num").alias("ref_num"), "owner", "merchants",
        F.coalesce("rejected_records", F.lit(0)).cast("bigint").alias("rejected_records"),
    )


def batch_reconciliation(ok: DataFrame, batches: DataFrame, txns: DataFrame) -> DataFrame:
    """Feed totals of each already stored batch next to its stored totals."""
    feed = ok.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("feed_count"), F.sum("amt").cast("decimal(28,2)").alias("feed_total")
    )
    ids = batches.groupBy(
        F.col("date").alias("bdate"), F.col("ref_num").alias("batch_ref_num"), F.col("merchant_id").alias("mid")
    ).agg(F.min("id").alias("batch_id"))
    matched = feed.join(ids, KEY)
    stored = txns.join(matched.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("store_count"), F.sum("amount").cast("decimal(28,2)").alias("store_total")
    )
    out = matched.join(stored, "batch_id", "left").select(
        F.col("bdate").alias("batch_date"), "batch_ref_num", F.col("mid").alias("merchant_id"), "batch_id",
        "feed_count", "feed_total",
        F.coalesce("store_count", F.lit(0)).cast("bigint").alias("store_count"),
        F.coalesce("store_total", F.lit(0)).cast("decimal(28,2)").alias("store_total"),
    )
    return out.withColumn(
        "matched",
        (F.col("feed_count") == F.col("store_count")) & (F.col("feed_total") == F.col("store_total")),
    )


# Reference SQL (DuckDB) of the replay and conflict checks.

REPLAYED_BATCHES_SQL = _CHECKED + """
, loaded AS (
  SELECT date, ref_num, merchant_id, min(id) AS batch_id FROM store_batches
  WHERE id IN (SELECT batch_id FROM store_txns) GROUP BY ALL
)
SELECT ok.bdate AS batch_date, ok.batch_ref_num, ok.mid AS merchant_id, l.batch_id, count(*) AS feed_records
FROM ok JOIN loaded l ON l.date = ok.bdate AND l.ref_num = ok.batch_ref_num AND l.merchant_id = ok.mid
GROUP BY ALL
"""

SHARED_BATCH_KEYS_SQL = _CHECKED + """
, stored_owner AS (SELECT date, ref_num, arg_min(merchant_id, id) AS owner FROM store_batches GROUP BY ALL),
feed_owner AS (SELECT bdate AS date, batch_ref_num AS ref_num, arg_min(mid, record_id) AS owner FROM ok GROUP BY ALL),
users AS (
  SELECT DISTINCT date, ref_num, merchant_id FROM store_batches
  UNION SELECT DISTINCT bdate, batch_ref_num, mid FROM ok
),
shared AS (SELECT date, ref_num, count(*) AS merchants FROM users GROUP BY ALL HAVING count(*) >= 2),
owned AS (
  SELECT s.date, s.ref_num, coalesce(so.owner, fo.owner) AS owner, s.merchants
  FROM shared s LEFT JOIN stored_owner so USING (date, ref_num) LEFT JOIN feed_owner fo USING (date, ref_num)
)
SELECT o.date, o.ref_num, o.owner, o.merchants,
  (SELECT count(*) FROM ok WHERE ok.bdate = o.date AND ok.batch_ref_num = o.ref_num AND ok.mid <> o.owner)
    AS rejected_records
FROM owned o
"""

BATCH_RECONCILIATION_SQL = _CHECKED + """
, feed AS (SELECT bdate, batch_ref_num, mid, count(*) AS feed_count, sum(amt) AS feed_total FROM ok GROUP BY ALL),
ids AS (SELECT date, ref_num, merchant_id, min(id) AS batch_id FROM store_batches GROUP BY ALL),
st AS (SELECT batch_id, count(*) AS n, sum(amount) AS s FROM store_txns GROUP BY batch_id)
SELECT f.bdate AS batch_date, f.batch_ref_num, f.mid AS merchant_id, i.batch_id,
  f.feed_count, CAST(f.feed_total AS DECIMAL(28, 2)) AS feed_total,
  CAST(coalesce(st.n, 0) AS BIGINT) AS store_count, CAST(coalesce(st.s, 0) AS DECIMAL(28, 2)) AS store_total,
  f.feed_count = coalesce(st.n, 0) AND f.feed_total = coalesce(st.s, 0) AS matched
FROM feed f JOIN ids i ON i.date = f.bdate AND i.ref_num = f.batch_ref_num AND i.merchant_id = f.mid
LEFT JOIN st ON st.batch_id = i.batch_id
"""
