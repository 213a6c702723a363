"""Typing and validation of feed records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions import fields as FX
from ledgerlane.operators.headers import header_status


def cast_fields(records: DataFrame) -> DataFrame:
    """Typed values of each record; text that does not convert gives null."""
    return records.select(
        "record_id",
        FX.parse_merchant_id("merchant_id").alias("merchant_id"),
        FX.parse_date("batch_date").alias("batch_date"),
        FX.parse_date("transaction_date").alias("transaction_date"),
        FX.parse_amount("amount").alias("amount"),
    )


def with_status(
    files: DataFrame,
    records: DataFrame,
    strict: bool = False,
    mapping: Mapping[str, str] = S.DEFAULT_MAPPING,
) -> DataFrame:
    """Records with a ``status`` column: the first rule they break, or ``ok``.

    The per-file header result is joined on ``file_id``; that table has one
    small row per file, so the join is broadcast when Spark measures it small.
    """
    header_ok = header_status(files, mapping).select(
        "file_id", (F.col("status") == S.HEADER_OK).alias("_header_ok")
    )
    return (
        records.join(header_ok, "file_id", "left")
        .withColumn("status", FX.record_status(strict=strict, header_ok=F.col("_header_ok")))
        .drop("_header_ok")
    )


def validate_rows(files: DataFrame, records: DataFrame, strict: bool = False) -> DataFrame:
    return with_status(files, records, strict).select("record_id", "status")


def write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write every record's status in one pass, and the fields of the rejected ones.

    The quarantine is the folder ``rejected=true``. Returns the status of all records.
    """
    bad = F.col("status") != S.OK
    fields = [F.when(bad, F.col(f)).alias(f) for f in S.FIELDS]
    rows = checked.select("record_id", "status", *fields, bad.alias("rejected"))
    rows.write.partitionBy("rejected").parquet(path)
    return checked.sparkSession.read.schema(rows.schema).parquet(path).select("record_id", "status")


def reject_summary(files: DataFrame, records: DataFrame) -> DataFrame:
    """Rejected records per file and reason."""
    return (
        with_status(files, records)
        .where(F.col("status") != S.OK)
        .groupBy("file_id", "status")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def ok_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Valid records with typed key columns added (``mid``, ``bdate``, ``tdate``, ``amt``)."""
    return (
        with_status(files, records)
        .where(F.col("status") == S.OK)
        .withColumn("mid", FX.parse_merchant_id("merchant_id"))
        .withColumn("bdate", FX.parse_date("batch_date"))
        .withColumn("tdate", FX.parse_date("transaction_date"))
        .withColumn("amt", FX.parse_amount("amount"))
    )


def _status_sql(max_tt: int, max_ct: int) -> str:
    """DuckDB text of the records with their validation status (CTE ``checked``)."""
    return f"""
WITH named AS (
  SELECT file_id, header,
         list_transform(string_split(header, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN x[2:length(x) - 1] ELSE x END) AS names
  FROM feed_files
), hdr AS (
  SELECT file_id,
         header IS NOT NULL AND list_has_all(names, ['Merchant ID', 'Merchant Name', 'Batch Date',
           'Batch Reference Number', 'Transaction Date', 'Transaction Type', 'Transaction Card Type',
           'Transaction Card Number', 'Transaction Amount']) AS header_ok
  FROM named
), checked AS (
  SELECT r.*,
    CASE
      WHEN NOT coalesce(h.header_ok, false) THEN 'bad_header'
      WHEN NOT coalesce(regexp_full_match(r.merchant_id, '[0-9]{{1,18}}'), false) THEN 'bad_merchant_id'
      WHEN NOT coalesce(regexp_full_match(r.batch_ref_num, '[0-9]{{1,24}}'), false) THEN 'bad_batch_ref_num'
      WHEN NOT coalesce(regexp_full_match(r.batch_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
           OR try_strptime(r.batch_date, '%Y-%m-%d') IS NULL THEN 'bad_batch_date'
      WHEN NOT coalesce(regexp_full_match(r.transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
           OR try_strptime(r.transaction_date, '%Y-%m-%d') IS NULL THEN 'bad_transaction_date'
      WHEN NOT coalesce(regexp_full_match(r.amount, '-?[0-9]+([.][0-9]+)?'), false)
           OR TRY_CAST(r.amount AS DECIMAL(18, 2)) IS NULL THEN 'bad_amount'
      WHEN coalesce(length(r.merchant_name), 0) > 100 OR coalesce(length(r.card_number), 0) > 20
           OR coalesce(length(r.transaction_type), 0) > {max_tt}
           OR coalesce(length(r.card_type), 0) > {max_ct} THEN 'too_long'
      ELSE 'ok'
    END AS status
  FROM feed_records r LEFT JOIN hdr h USING (file_id)
), ok AS (
  SELECT *, CAST(merchant_id AS BIGINT) AS mid, CAST(batch_date AS DATE) AS bdate,
         CAST(transaction_date AS DATE) AS tdate, CAST(amount AS DECIMAL(18, 2)) AS amt
  FROM checked WHERE status = 'ok'
)
"""


# DuckDB CTEs ``checked`` (every record with its status) and ``ok`` (valid
# records with typed keys), shared by the reference SQL of feed queries.
CHECKED_RECORDS_SQL = _status_sql(255, 255)
STRICT_CHECKED_RECORDS_SQL = _status_sql(20, 2)

# Reference SQL (DuckDB): status of every record.
RECORD_STATUS_SQL = CHECKED_RECORDS_SQL + "SELECT record_id, status FROM checked"
STRICT_RECORD_STATUS_SQL = STRICT_CHECKED_RECORDS_SQL + "SELECT record_id, status FROM checked"

# Reference SQL (DuckDB): rejected records per file and reason.
REJECTS_PER_FILE_SQL = CHECKED_RECORDS_SQL + """
SELECT file_id, status, count(*) AS records FROM checked WHERE status <> 'ok' GROUP BY file_id, status
"""

# Reference SQL (DuckDB): typed fields of every record.
TYPED_FIELDS_SQL = """
SELECT record_id,
  CASE WHEN regexp_full_match(merchant_id, '[0-9]{1,18}') THEN CAST(merchant_id AS BIGINT) END AS merchant_id,
  CASE WHEN regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(batch_date, '%Y-%m-%d') AS DATE) END AS batch_date,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
  CASE WHEN regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS amount
FROM feed_records
"""
