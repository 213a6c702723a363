"""Reports over the store, all built on one joined view of the five tables."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEW_COLUMNS = [
    "transaction_id", "batch_id", "type_id", "card_type_id", "transaction_date", "card_number",
    "amount", "batch_date", "batch_ref_num", "merchant_id", "merchant_name", "card_type",
    "transaction_type",
]


def settlement_view(store: dict[str, DataFrame]) -> DataFrame:
    """Every transaction whose batch, merchant and both types exist, with their columns.

    Parents stored more than once count once (batch copies are equal rows; a
    merchant id keeps its smallest non-null name), so the inner joins never
    multiply a transaction. Merchants join the batches first, so transactions are
    shuffled by batch only, never by a merchant that holds many of them.
    """
    batches = store["batches"].select(
        F.col("id").alias("batch_id"), F.col("date").alias("batch_date"),
        F.col("ref_num").alias("batch_ref_num"), "merchant_id",
    ).distinct()
    merchants = store["merchants"].groupBy(F.col("id").alias("merchant_id")).agg(
        F.min("name").alias("merchant_name")
    )
    return _joined(store, batches.join(merchants, "merchant_id"))


def bucketed_view(store: dict[str, DataFrame]) -> DataFrame:
    """The same view over tables in buckets by batch, whose batches carry their merchants' names."""
    return _joined(store, store["batches"].select(
        "batch_id", F.col("date").alias("batch_date"), F.col("ref_num").alias("batch_ref_num"), "merchant_id", "merchant_name"
    ))


def _joined(store: dict[str, DataFrame], batches: DataFrame) -> DataFrame:
    card_types = store["card_types"].select(F.col("id").alias("card_type_id"), F.col("name").alias("card_type"))
    txn_types = store["transaction_types"].select(F.col("id").alias("type_id"), F.col("name").alias("transaction_type"))
    txns = store["transactions"].select(
        F.col("id").alias("transaction_id"), "batch_id", "type_id", "card_type_id",
        F.col("date").alias("transaction_date"), "card_number", "amount",
    )
    return (
        txns.join(batches, "batch_id")
        .join(card_types, "card_type_id")
        .join(txn_types, "type_id")
        .select(*VIEW_COLUMNS)
    )


def _in_range(view: DataFrame, date_from, date_to) -> DataFrame:
    return view.where(F.col("transaction_date").between(F.lit(date_from), F.lit(date_to)))


def _totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total")
    )


def first_batch_key(store: dict[str, DataFrame]) -> tuple[int, dt.date, str] | None:
    """(merchant, date, reference) of the stored batch with the smallest id."""
    row = store["batches"].orderBy("id").select("merchant_id", "date", "ref_num").first()
    return None if row is None else (row[0], row[1], row[2])


def batch_transactions(view: DataFrame, merchant_id: int, batch_date, ref_num: str) -> DataFrame:
    """All joined columns of one batch's transactions."""
    return view.where(
        (F.col("merchant_id") == F.lit(merchant_id))
        & (F.col("batch_date") == F.lit(batch_date))
        & (F.col("batch_ref_num") == F.lit(ref_num))
    )


def batch_card_summary(view: DataFrame, merchant_id: int, batch_date, ref_num: str) -> DataFrame:
    return _totals(batch_transactions(view, merchant_id, batch_date, ref_num), "card_type")


def merchant_card_summary(view: DataFrame, merchant_id: int, date_from, date_to) -> DataFrame:
    rows = _in_range(view, date_from, date_to).where(F.col("merchant_id") == F.lit(merchant_id))
    return _totals(rows, "card_type")


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int, spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, with ``rank`` 1..k.

    Runs in two rounds so a group with very many rows is never ranked by one
    task: rows are first cut by a hash of the whole row into ``spread`` slices
    and the top ``k`` of each slice is kept, then the group's top ``k`` is taken
    among those at most ``k * spread`` candidates. The global top ``k`` is always
    among the slice winners, so the result is exact.
    """
    slice_ = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
    first = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    cands = (
        df.withColumn("_slice", slice_)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return cands.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_merchants(view: DataFrame, date_from, date_to, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest net amount in a transaction date range.

    Ties go to the smaller merchant id; merchants sharing a name stay separate.
    """
    totals = _totals(_in_range(view, date_from, date_to), "merchant_id", "merchant_name")
    ranked = totals.orderBy(F.desc("total"), F.asc("merchant_id")).limit(k)
    order = Window.orderBy(F.desc("total"), F.asc("merchant_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "merchant_id", "merchant_name", "txn_count", "total",
    )


def last_batch(batches: DataFrame) -> DataFrame:
    """The stored batch with the highest id (not the latest date)."""
    return batches.orderBy(F.desc("id")).limit(1).select("id", "date", "ref_num", "merchant_id")


def batch_card_summary_all(view: DataFrame) -> DataFrame:
    return _totals(view, "batch_id", "card_type")


def merchant_card_summary_all(view: DataFrame, date_from, date_to) -> DataFrame:
    return _totals(_in_range(view, date_from, date_to), "merchant_id", "card_type")


def batch_listing(store: dict[str, DataFrame]) -> DataFrame:
    """Every stored batch whose merchant exists, with its transaction count and total."""
    batches = store["batches"].select("id", "date", "ref_num", "merchant_id").distinct()
    merchants = store["merchants"].groupBy(F.col("id").alias("merchant_id")).agg(
        F.min("name").alias("merchant_name")
    )
    totals = _totals(store["transactions"], "batch_id")
    return (
        batches.join(merchants, "merchant_id")
        .join(totals, batches["id"] == totals["batch_id"], "left")
        .select(
            batches["id"].alias("batch_id"), "merchant_id", "merchant_name",
            F.col("date").alias("batch_date"), "ref_num",
            F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
            F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total"),
        )
    )


def daily_settlement(view: DataFrame) -> DataFrame:
    return view.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def merchant_statements(view: DataFrame) -> DataFrame:
    """Opening total, sales, refunds and closing total of every merchant's months, from first to last.

    Months without transactions between them are included.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    zero = F.lit(0).cast("decimal(28,2)")

    def sum_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))).cast("decimal(28,2)"), zero)

    active = view.groupBy("merchant_id", month).agg(
        F.count(F.lit(1)).alias("txn_count"), sum_where(F.col("amount") > 0).alias("sales"),
        sum_where(F.col("amount") < 0).alias("refunds"),
    )
    months = active.groupBy("merchant_id").agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    earlier = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    filled = months.join(active, ["merchant_id", "month"], "left").select(
        "merchant_id", "month", F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.coalesce("sales", zero).alias("sales"), F.coalesce("refunds", zero).alias("refunds"),
    )
    opening = F.coalesce(F.sum(F.col("sales") + F.col("refunds")).over(earlier), zero).cast("decimal(28,2)")
    return filled.withColumn("opening", opening).select(
        "merchant_id", "month", "opening", "txn_count", "sales", "refunds",
        (F.col("opening") + F.col("sales") + F.col("refunds")).cast("decimal(28,2)").alias("closing"),
    )


def top_merchants_by_month(view: DataFrame, k: int = 10) -> DataFrame:
    totals = _totals(
        view.withColumn("month", F.trunc("transaction_date", "month")), "month", "merchant_id", "merchant_name"
    )
    ranked = top_k(totals, ["month"], [F.desc("total"), F.asc("merchant_id")], k)
    return ranked.select("month", "rank", "merchant_id", "merchant_name", "txn_count", "total")


def refund_summary(view: DataFrame) -> DataFrame:
    sale = F.col("transaction_type") == "Sale"
    refund = F.col("transaction_type") == "Refund"
    out = view.groupBy("merchant_id").agg(
        F.count_if(sale).alias("sale_count"),
        F.coalesce(F.sum(F.when(sale, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("sale_total"),
        F.count_if(refund).alias("refund_count"),
        F.coalesce(F.sum(F.when(refund, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("refund_total"),
    )
    n = F.col("sale_count") + F.col("refund_count")
    return out.withColumn(
        "refund_share", F.when(n > 0, F.col("refund_count").cast("double") / n.cast("double"))
    )


def merchant_activity(view: DataFrame) -> DataFrame:
    return view.groupBy("merchant_id", "merchant_name").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
    )


def card_mix_by_month(view: DataFrame) -> DataFrame:
    per = _totals(view.withColumn("month", F.trunc("transaction_date", "month")), "month", "card_type")
    month_total = F.sum("txn_count").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("txn_count").cast("double") / month_total.cast("double"))


def approx_distinct_cards(view: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct card numbers per merchant, from one HyperLogLog sketch each.

    Sketches have a fixed size (2 to the power ``log_size`` registers at most) and
    are merged map-side. They are exact while they hold few values.
    """
    sketch = F.hll_sketch_agg("card_number", log_size)
    return view.groupBy("merchant_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("cards"))


def approx_amount_quantiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amount per card type."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return view.groupBy("card_type").agg(q.alias("q")).select(
        "card_type",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


# Reference SQL (DuckDB). ``view`` is the joined store, as the Spark view builds it.
SETTLEMENT_VIEW_CTE_SQL = """
WITH b AS (SELECT DISTINCT id, date, ref_num, merchant_id FROM store_batches),
m AS (SELECT id, min(name) AS name FROM store_merchants GROUP BY id),
view AS (
  SELECT t.id AS transaction_id, t.batch_id, t.type_id, t.card_type_id, t.date AS transaction_date,
         t.card_number, t.amount, b.date AS batch_date, b.ref_num AS batch_ref_num, b.merchant_id,
         m.name AS merchant_name, ct.name AS card_type, tt.name AS transaction_type
  FROM store_txns t JOIN b ON b.id = t.batch_id JOIN m ON m.id = b.merchant_id
  JOIN store_card_types ct ON ct.id = t.card_type_id JOIN store_txn_types tt ON tt.id = t.type_id
),
first_batch AS (SELECT merchant_id, date, ref_num FROM store_batches ORDER BY id LIMIT 1)
"""

SETTLEMENT_VIEW_SQL = SETTLEMENT_VIEW_CTE_SQL + "SELECT * FROM view"

FIRST_BATCH_TRANSACTIONS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT v.* FROM view v JOIN first_batch f
  ON v.merchant_id = f.merchant_id AND v.batch_date = f.date AND v.batch_ref_num = f.ref_num
"""

FIRST_BATCH_CARD_TOTALS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT card_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM view v JOIN first_batch f
  ON v.merchant_id = f.merchant_id AND v.batch_date = f.date AND v.batch_ref_num = f.ref_num
GROUP BY card_type
"""

HOT_MERCHANT_CARD_TOTALS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT card_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM view WHERE merchant_id = 731905246618402917
  AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
GROUP BY card_type
"""

TOP_TEN_MERCHANTS_H2_2024_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, merchant_id) AS INTEGER) AS rank, *
FROM (
  SELECT merchant_id, merchant_name, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
  FROM view WHERE transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
  GROUP BY merchant_id, merchant_name
) QUALIFY rank <= 10
"""

HIGHEST_BATCH_SQL = """
SELECT DISTINCT id, date, ref_num, merchant_id FROM store_batches
WHERE id = (SELECT max(id) FROM store_batches)
"""

BATCH_CARD_TOTALS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT batch_id, card_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM view GROUP BY batch_id, card_type
"""

MERCHANT_CARD_TOTALS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT merchant_id, card_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM view WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
GROUP BY merchant_id, card_type
"""

BATCH_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT id, date, ref_num, merchant_id FROM store_batches),
m AS (SELECT id, min(name) AS name FROM store_merchants GROUP BY id),
t AS (SELECT batch_id, count(*) AS n, sum(amount) AS s FROM store_txns GROUP BY batch_id)
SELECT b.id AS batch_id, b.merchant_id, m.name AS merchant_name, b.date AS batch_date, b.ref_num,
       CAST(coalesce(t.n, 0) AS BIGINT) AS txn_count, CAST(coalesce(t.s, 0) AS DECIMAL(28, 2)) AS total
FROM b JOIN m ON m.id = b.merchant_id LEFT JOIN t ON t.batch_id = b.id
"""

DAILY_TOTALS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT transaction_date, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total,
       count(DISTINCT merchant_id) AS merchants
FROM view GROUP BY transaction_date
"""

MONTHLY_STATEMENTS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
, span AS (
  SELECT merchant_id, unnest(generate_series(date_trunc('month', min(transaction_date)),
         date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)) AS month
  FROM view GROUP BY merchant_id
), s AS (
  SELECT span.merchant_id, CAST(span.month AS DATE) AS month, count(transaction_id) AS txn_count,
         coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS sales,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refunds
  FROM span LEFT JOIN view v
    ON v.merchant_id = span.merchant_id AND date_trunc('month', v.transaction_date) = span.month
  GROUP BY ALL
), t AS (SELECT *, sum(sales + refunds) OVER (PARTITION BY merchant_id ORDER BY month) AS closing FROM s)
SELECT merchant_id, month, CAST(closing - sales - refunds AS DECIMAL(28, 2)) AS opening, txn_count,
       CAST(sales AS DECIMAL(28, 2)) AS sales, CAST(refunds AS DECIMAL(28, 2)) AS refunds,
       CAST(closing AS DECIMAL(28, 2)) AS closing FROM t
"""

MONTHLY_TOP_TEN_MERCHANTS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, merchant_name, txn_count, total
FROM (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_id, merchant_name,
         count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
  FROM view GROUP BY ALL
) QUALIFY rank <= 10
"""

SALES_AND_REFUNDS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT merchant_id,
  count(*) FILTER (WHERE transaction_type = 'Sale') AS sale_count,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'Sale'), 0) AS DECIMAL(28, 2)) AS sale_total,
  count(*) FILTER (WHERE transaction_type = 'Refund') AS refund_count,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'Refund'), 0) AS DECIMAL(28, 2)) AS refund_total,
  CASE WHEN count(*) FILTER (WHERE transaction_type IN ('Sale', 'Refund')) > 0
       THEN (count(*) FILTER (WHERE transaction_type = 'Refund'))::DOUBLE
            / (count(*) FILTER (WHERE transaction_type IN ('Sale', 'Refund')))::DOUBLE END AS refund_share
FROM view GROUP BY merchant_id
"""

MERCHANT_SPANS_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT merchant_id, merchant_name, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT batch_id) AS batches, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total
FROM view GROUP BY merchant_id, merchant_name
"""

MONTHLY_CARD_MIX_SQL = SETTLEMENT_VIEW_CTE_SQL + """
SELECT month, card_type, txn_count, total, txn_count::DOUBLE / sum(txn_count) OVER (PARTITION BY month) AS share
FROM (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, card_type, count(*) AS txn_count,
         CAST(sum(amount) AS DECIMAL(28, 2)) AS total
  FROM view GROUP BY ALL
)
"""
