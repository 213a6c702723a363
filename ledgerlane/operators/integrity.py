"""Constraint checks the Parquet store cannot enforce, and cascading deletes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S

# Table names used in reports, per store table.
TABLE_NAMES = {
    "merchants": "store_merchants",
    "batches": "store_batches",
    "card_types": "store_card_types",
    "transaction_types": "store_txn_types",
    "transactions": "store_txns",
}


def _dup(df: DataFrame, table: str, columns: str, key, value) -> DataFrame:
    return (
        df.where(key.isNotNull())
        .groupBy(key.alias("_k"))
        .agg(value.alias("value"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table"), F.lit("duplicate_key").alias("kind"),
            F.lit(columns).alias("columns"), "value", "rows",
        )
    )


def check_keys(store: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary or unique keys and nulls in required columns."""
    parts = []
    for name in ("merchants", "batches", "card_types", "transaction_types", "transactions"):
        df = store[name]
        parts.append(_dup(df, TABLE_NAMES[name], "id", F.col("id"), F.first(F.col("id").cast("string"))))
    b = store["batches"]
    pair_key = F.when(F.col("date").isNotNull() & F.col("ref_num").isNotNull(), F.struct("date", "ref_num"))
    parts.append(
        _dup(b, TABLE_NAMES["batches"], "date,ref_num", pair_key,
             F.first(F.concat_ws("|", F.date_format("date", "yyyy-MM-dd"), F.col("ref_num"))))
    )
    for name in ("card_types", "transaction_types"):
        df = store[name]
        key = F.when(F.col("name").isNotNull(), F.collate(F.col("name"), S.TYPE_COLLATION))
        parts.append(_dup(df, TABLE_NAMES[name], "name", key, F.min(F.collate(F.col("name"), "UTF8_BINARY"))))
    for name, schema in S.STORE_TABLES.items():
        cols = [f.name for f in schema.fields if not (name in ("card_types", "transaction_types") and f.name == "name")]
        df = store[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("rows")) for c in cols]))
        ).where(F.col("rows") > 0)
        parts.append(
            stacked.select(
                F.lit(TABLE_NAMES[name]).alias("table"), F.lit("null_required").alias("kind"), "columns",
                F.lit(None).cast("string").alias("value"), "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(store: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key has no parent row, for all four keys."""
    m_ids = store["merchants"].select(F.col("id").alias("_p")).distinct()
    b_ids = store["batches"].select(F.col("id").alias("_p")).distinct()
    tt_ids = store["transaction_types"].select(F.col("id").alias("_p")).distinct()
    ct_ids = store["card_types"].select(F.col("id").alias("_p")).distinct()
    checks = [
        ("batches", "merchant_id", m_ids),
        ("transactions", "batch_id", b_ids),
        ("transactions", "type_id", tt_ids),
        ("transactions", "card_type_id", ct_ids),
    ]
    parts = []
    for child, col, parents in checks:
        rows = store[child].select(F.col("id").alias("child_id"), F.col(col).alias("_p"))
        parts.append(
            rows.join(parents, "_p", "left_anti")
            .select(
                F.lit(TABLE_NAMES[child]).alias("table"), F.lit(col).alias("column"), "child_id",
                F.col("_p").alias("missing_value"),
            )
            .distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_batches(batches: DataFrame, txns: DataFrame) -> DataFrame:
    """Stored batches that no transaction refers to (a load stopped after its parents)."""
    used = txns.select(F.col("batch_id").alias("id")).distinct()
    return batches.join(used, "id", "left_anti").dropDuplicates(["id"]).select("id", "date", "ref_num", "merchant_id")


def merchants_without_batches(merchants: DataFrame, batches: DataFrame) -> DataFrame:
    used = batches.select(F.col("merchant_id").alias("id")).distinct()
    return merchants.join(used, "id", "left_anti").groupBy("id").agg(F.min("name").alias("name"))


def cascade_delete(store: dict[str, DataFrame], merchant_id: int) -> dict[str, DataFrame]:
    """The five tables without one merchant, its batches and their transactions.

    Rows that were orphans before stay; nothing else changes.
    """
    m = F.lit(merchant_id)
    gone_batches = store["batches"].where(F.col("merchant_id") == m).select(F.col("id").alias("batch_id")).distinct()
    return {
        "merchants": store["merchants"].where(~F.coalesce(F.col("id") == m, F.lit(False))),
        "batches": store["batches"].where(~F.coalesce(F.col("merchant_id") == m, F.lit(False))),
        "card_types": store["card_types"],
        "transaction_types": store["transaction_types"],
        "transactions": store["transactions"].join(gone_batches, "batch_id", "left_anti"),
    }


# Column of the transactions that refers to each table.
TRANSACTION_PARENTS = {"batches": "batch_id", "card_types": "card_type_id", "transaction_types": "type_id"}


def delete_parents(store: dict[str, DataFrame], name: str, gone: Column) -> dict[str, DataFrame]:
    """The five tables without the rows of table ``name`` that meet ``gone``, and their transactions."""
    gone = F.coalesce(gone, F.lit(False))
    parent = TRANSACTION_PARENTS[name]
    ids = store[name].where(gone).select(F.col("id").alias(parent)).distinct()
    return store | {
        name: store[name].where(~gone),
        "transactions": store["transactions"].join(ids, parent, "left_anti"),
    }


def table_rows(store: dict[str, DataFrame], out: str, names: bool = True) -> DataFrame:
    """Rows of each table as column ``out``, copies included, by the names used in reports or the plain ones."""
    counts = [
        rows.agg(F.count(F.lit(1)).alias(out)).select(F.lit(TABLE_NAMES[name] if names else name).alias("table"), out)
        for name, rows in store.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def removed_rows(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table, the rows before a delete, the removed ones and those left."""
    return table_rows(before, "rows_before").join(table_rows(after, "rows_after"), "table").select(
        "table", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"
    )


# Reference SQL (DuckDB) of the integrity checks.
PARENT_CASCADE_COUNTS_SQL = """
WITH gone AS (
  SELECT 'batch' AS deleted, 'store_batches' AS "table", id FROM store_batches
  WHERE id = (SELECT max(id) FROM store_batches)
  UNION ALL SELECT 'card_type', 'store_card_types', id FROM store_card_types WHERE name = 'Visa'
  UNION ALL SELECT 'transaction_type', 'store_txn_types', id FROM store_txn_types WHERE name = 'Refund'
), removed AS (
  SELECT deleted, "table", count(*) AS n FROM gone GROUP BY ALL
  UNION ALL
  SELECT deleted, 'store_txns', count(*) FROM store_txns t JOIN (SELECT DISTINCT deleted, id FROM gone) g
    ON g.id = CASE g.deleted WHEN 'batch' THEN t.batch_id WHEN 'card_type' THEN t.card_type_id ELSE t.type_id END
  GROUP BY deleted
), sizes AS (
  SELECT 'store_merchants' AS "table", count(*) AS rows_before FROM store_merchants
  UNION ALL SELECT 'store_batches', count(*) FROM store_batches
  UNION ALL SELECT 'store_card_types', count(*) FROM store_card_types
  UNION ALL SELECT 'store_txn_types', count(*) FROM store_txn_types
  UNION ALL SELECT 'store_txns', count(*) FROM store_txns
)
SELECT d.deleted, s."table", rows_before, coalesce(n, 0) AS rows_removed, rows_before - coalesce(n, 0) AS rows_after
FROM sizes s CROSS JOIN (VALUES ('batch'), ('card_type'), ('transaction_type')) d(deleted)
LEFT JOIN removed r ON r.deleted = d.deleted AND r."table" = s."table"
"""

DANGLING_REFERENCES_SQL = """
SELECT DISTINCT 'store_batches' AS "table", 'merchant_id' AS "column", id AS child_id, merchant_id AS missing_value
FROM store_batches WHERE merchant_id NOT IN (SELECT id FROM store_merchants WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'store_txns', 'batch_id', id, batch_id FROM store_txns
WHERE batch_id NOT IN (SELECT id FROM store_batches WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'store_txns', 'type_id', id, type_id FROM store_txns
WHERE type_id NOT IN (SELECT id FROM store_txn_types)
UNION ALL
SELECT DISTINCT 'store_txns', 'card_type_id', id, card_type_id FROM store_txns
WHERE card_type_id NOT IN (SELECT id FROM store_card_types)
"""

BATCHES_WITHOUT_TRANSACTIONS_SQL = """
SELECT DISTINCT id, date, ref_num, merchant_id FROM store_batches
WHERE id NOT IN (SELECT batch_id FROM store_txns)
"""

MERCHANTS_WITHOUT_BATCHES_SQL = """
SELECT id, min(name) AS name FROM store_merchants
WHERE id NOT IN (SELECT merchant_id FROM store_batches) GROUP BY id
"""

HOT_MERCHANT_CASCADE_COUNTS_SQL = """
WITH gone AS (SELECT DISTINCT id FROM store_batches WHERE merchant_id = 731905246618402917),
c AS (
  SELECT 'store_merchants' AS "table", count(*) AS rows_before,
         count(*) FILTER (WHERE id = 731905246618402917) AS rows_removed FROM store_merchants
  UNION ALL SELECT 'store_batches', count(*), count(*) FILTER (WHERE merchant_id = 731905246618402917)
  FROM store_batches
  UNION ALL SELECT 'store_card_types', count(*), 0 FROM store_card_types
  UNION ALL SELECT 'store_txn_types', count(*), 0 FROM store_txn_types
  UNION ALL SELECT 'store_txns', count(*), count(*) FILTER (WHERE batch_id IN (SELECT id FROM gone))
  FROM store_txns
)
SELECT "table", rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM c
"""
