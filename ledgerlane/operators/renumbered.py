"""New batches whose transactions already stand in the store under another batch key.

A batch can only stand in another if its rarest record does. So each new batch looks up the stored
batches that hold its rarest record, and only those are compared in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import materialize

KEY = ["batch_date", "batch_ref_num", "merchant_id"]
# What makes two transactions equal. The coded card number tells null from every text.
RECORD = ["date", "card", "amount"]


def _records(rows: DataFrame, date: str, batch: list[str], out: str) -> DataFrame:
    """Distinct records of every batch with their number."""
    card = F.coalesce(F.concat(F.lit("v"), F.col("card_number")), F.lit("n")).alias("card")
    return rows.groupBy(*batch, F.col(date).alias("date"), card, "amount").agg(F.count(F.lit(1)).alias(out))


def renumbered_batches(staged: DataFrame, batches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each staged batch with every stored batch that holds all its transactions, repeats included.

    Merchants may differ. A pair under the same key is left out.
    """
    new = materialize(_records(staged, "transaction_date", KEY, "wanted"))
    held = _records(transactions.where(F.col("amount").isNotNull()), "date", ["batch_id"], "held")
    held = materialize(held.join(new.select(*RECORD).distinct(), RECORD, "left_semi"))
    spread = held.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("batches"))
    # A record that the store lacks gives its batch no partner, so it is the rarest of all.
    rarest = new.join(spread, RECORD, "left").groupBy(*KEY).agg(
        F.min(F.struct(F.coalesce("batches", F.lit(0)).alias("batches"), *RECORD)).alias("rarest"),
        F.count(F.lit(1)).alias("different"), F.sum("wanted").alias("records"),
    )
    pairs = rarest.where(F.col("rarest.batches") > 0).select(
        *KEY, "different", "records", *[F.col(f"rarest.{c}").alias(c) for c in RECORD]
    ).join(held, RECORD).select(*KEY, "different", "records", "batch_id")
    agreeing = (
        pairs.join(new, KEY).join(held, ["batch_id", *RECORD]).where(F.col("held") >= F.col("wanted"))
        .groupBy(*KEY, "batch_id", "different", "records").agg(F.count(F.lit(1)).alias("agreeing"))
        .where(F.col("agreeing") == F.col("different"))
    )
    found = materialize(agreeing)
    sizes = transactions.join(found.select("batch_id").distinct(), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("stored_records")
    )
    stored = batches.select(F.col("id").alias("batch_id"), "date", "ref_num", F.col("merchant_id").alias("owner")).distinct()
    same = (
        F.col("date").eqNullSafe(F.col("batch_date")) & F.col("ref_num").eqNullSafe(F.col("batch_ref_num"))
        & F.col("owner").eqNullSafe(F.col("merchant_id"))
    )
    return found.join(sizes, "batch_id").join(stored, "batch_id").where(~same).select(
        *KEY, F.col("batch_id").alias("stored_batch_id"), "records", "stored_records"
    )


# Reference SQL (DuckDB): every staged batch against every stored one that shares a record.
RENUMBERED_BATCHES_SQL = """
WITH n AS (
  SELECT batch_date, batch_ref_num, merchant_id, transaction_date AS date, card_number, amount, count(*) AS c
  FROM staged_records GROUP BY ALL
), s AS (SELECT batch_id, date, card_number, amount, count(*) AS c FROM store_txns GROUP BY ALL),
need AS (SELECT batch_date, batch_ref_num, merchant_id, count(*) AS k, sum(c) AS records FROM n GROUP BY ALL),
hits AS (
  SELECT n.batch_date, n.batch_ref_num, n.merchant_id, s.batch_id, count(*) AS k
  FROM n JOIN s ON n.date = s.date AND n.amount = s.amount AND n.card_number IS NOT DISTINCT FROM s.card_number
    AND s.c >= n.c GROUP BY ALL
)
SELECT h.batch_date, h.batch_ref_num, h.merchant_id, h.batch_id AS stored_batch_id,
       CAST(need.records AS BIGINT) AS records, t.n AS stored_records
FROM hits h JOIN need USING (batch_date, batch_ref_num, merchant_id, k)
JOIN (SELECT DISTINCT id, date, ref_num, merchant_id AS owner FROM store_batches) b ON b.id = h.batch_id
JOIN (SELECT batch_id, count(*) AS n FROM store_txns GROUP BY ALL) t ON t.batch_id = h.batch_id
WHERE NOT (b.date = h.batch_date AND b.ref_num = h.batch_ref_num AND b.owner = h.merchant_id)
"""
