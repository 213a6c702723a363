"""Store maintenance: CSV export, date-partitioned rewrite, cascading delete output."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions.fields import csv_quote
from ledgerlane.operators.ids import number_in_order
from ledgerlane.session import join_files, materialize, path_exists, rename_path


def feed_lines(view: DataFrame) -> DataFrame:
    """The store as CSV lines in the default nine-field layout, header first.

    ``line_no`` 1 is the header; transactions follow in ascending id. Every
    field is quoted with inner quotes doubled; a null is an empty field.
    """
    header = ",".join('"' + h + '"' for h in S.DEFAULT_HEADERS)
    values = [
        F.col("merchant_id").cast("string"), F.col("merchant_name"),
        F.date_format("batch_date", "yyyy-MM-dd"), F.col("batch_ref_num"),
        F.date_format("transaction_date", "yyyy-MM-dd"), F.col("transaction_type"),
        F.col("card_type"), F.col("card_number"), F.col("amount").cast("string"),
    ]
    body = view.select("transaction_id", F.concat_ws(",", *[csv_quote(v) for v in values]).alias("text"))
    numbered = number_in_order(materialize(body), "transaction_id", 2, "line_no")
    first = view.sparkSession.createDataFrame([(1, header)], "line_no bigint, text string")
    return first.unionByName(numbered.select("line_no", "text"))


def write_feed_csv(lines: DataFrame, path: str) -> None:
    """Write the lines as one CSV file ``feed.csv`` with CRLF line ends, in line order.

    Ranges of lines are sorted and written in parallel, and the file system joins them.
    """
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("text").write.option(
        "lineSep", "\r\n"
    ).text(f"{path}/parts")
    join_files(lines.sparkSession, f"{path}/parts", f"{path}/feed.csv")


def write_by_batch(store: dict[str, DataFrame], root: str, name: str, buckets: int) -> dict[str, DataFrame]:
    """Write transactions and batches in buckets by batch, so that joining them moves no rows.

    Each batch carries the name of its merchant. The tables are registered as ``<name>_transactions``
    and ``<name>_batches``.
    """
    spark = store["transactions"].sparkSession
    merchants = store["merchants"].groupBy(F.col("id").alias("merchant_id")).agg(F.min("name").alias("merchant_name"))
    batches = store["batches"].distinct().join(merchants, "merchant_id").withColumnRenamed("id", "batch_id")
    out = {}
    for table, rows in (("batches", batches), ("transactions", store["transactions"])):
        (
            rows.repartition(buckets, "batch_id").write.bucketBy(buckets, "batch_id").sortBy("batch_id")
            .option("path", f"{root}/{table}").saveAsTable(f"{name}_{table}")
        )
        out[table] = spark.table(f"{name}_{table}")
    return store | out


def rewrite_by_date(txns: DataFrame, target: str) -> DataFrame:
    """Rewrite transactions as a folder partitioned by date, sorted by (date, batch_id).

    The rows are range-partitioned on (date, batch_id), so a busy date is
    split over several tasks and files. The new folder is written next to the
    target and renamed into place only once complete, so a half-written copy is
    never read as the table. A table that was there is kept beside it, under
    the name of the target with ``.replaced-`` and a number of its own.
    """
    spark, target, run = txns.sparkSession, target.rstrip("/"), uuid.uuid4().hex
    staging, replaced = f"{target}.writing-{run}", f"{target}.replaced-{run}"
    (
        txns.repartitionByRange("date", "batch_id")
        .sortWithinPartitions("date", "batch_id")
        .write.partitionBy("date")
        .parquet(staging)
    )
    replaces = path_exists(spark, target)
    if replaces and not rename_path(spark, target, replaced):
        raise OSError(f"could not move {target} to {replaced}")
    if not rename_path(spark, staging, target):
        if replaces:
            rename_path(spark, replaced, target)
        raise OSError(f"could not move {staging} to {target}")
    return spark.read.schema(S.TRANSACTIONS).parquet(target)


def write_store(tables: dict[str, DataFrame], root: str) -> None:
    """Write whole store tables to a new location, parents before transactions."""
    for name in ("merchants", "card_types", "transaction_types", "batches", "transactions"):
        cols = [f.name for f in S.STORE_TABLES[name].fields]
        tables[name].select(*cols).write.mode("errorifexists").parquet(f"{root}/{name}")


def _quoted_sql(expr: str) -> str:
    return f"""CASE WHEN ({expr}) IS NULL THEN '' ELSE '"' || replace({expr}, '"', '""') || '"' END"""


_EXPORT_FIELDS_SQL = ", ".join(
    _quoted_sql(e)
    for e in (
        "CAST(merchant_id AS VARCHAR)", "merchant_name", "strftime(batch_date, '%Y-%m-%d')", "batch_ref_num",
        "strftime(transaction_date, '%Y-%m-%d')", "transaction_type", "card_type", "card_number",
        "CAST(amount AS VARCHAR)",
    )
)

# Reference SQL (DuckDB): the exported CSV lines of the store.
EXPORTED_FEED_LINES_SQL = f"""
WITH b AS (SELECT DISTINCT id, date, ref_num, merchant_id FROM store_batches),
m AS (SELECT id, min(name) AS name FROM store_merchants GROUP BY id),
view AS (
  SELECT t.id AS transaction_id, b.merchant_id, m.name AS merchant_name, b.date AS batch_date,
         b.ref_num AS batch_ref_num, t.date AS transaction_date, tt.name AS transaction_type,
         ct.name AS card_type, t.card_number, t.amount
  FROM store_txns t JOIN b ON b.id = t.batch_id JOIN m ON m.id = b.merchant_id
  JOIN store_card_types ct ON ct.id = t.card_type_id JOIN store_txn_types tt ON tt.id = t.type_id
)
SELECT CAST(1 AS BIGINT) AS line_no,
  '{",".join('"' + h + '"' for h in S.DEFAULT_HEADERS)}' AS text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY transaction_id), concat_ws(',', {_EXPORT_FIELDS_SQL})
FROM view
"""

TXN_ROWS_PER_DATE_SQL = "SELECT date, count(*) AS rows FROM store_txns GROUP BY date"
