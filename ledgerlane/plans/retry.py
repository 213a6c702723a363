"""Repair rejected records whose intended value is plain, and load them after all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions.fields import record_status
from ledgerlane.plans.importer import import_log, run_import
from ledgerlane.sources.store import Store

#: Reasons that a repair of the fields can lift.
FIELD_REASONS = [
    S.BAD_MERCHANT_ID, S.BAD_BATCH_REF_NUM, S.BAD_BATCH_DATE, S.BAD_TRANSACTION_DATE, S.BAD_AMOUNT, S.TOO_LONG,
]
# yyyy/MM/dd or yyyyMMdd
OTHER_DATE = r"\A([0-9]{4})(/?)([0-9]{2})\2([0-9]{2})\z"


def repaired(records: DataFrame) -> DataFrame:
    """Records without spaces around the merchant id, with ISO dates and amounts without ``$`` and commas."""
    dates = {c: F.regexp_replace(c, OTHER_DATE, "$1-$3-$4") for c in ("batch_date", "transaction_date")}
    amount = F.replace(F.regexp_replace("amount", r"\A\$", ""), F.lit(","), F.lit(""))
    return records.withColumns({"merchant_id": F.trim("merchant_id"), "amount": amount, **dates})


def retry_rejects(store: Store, feed: str, keys: list[str]) -> DataFrame:
    """Import the rejected records of ``feed`` again, repaired, and return a result for each.

    They are read from the log of the feed's first complete import, so the feed itself is not
    read again. Batches that this import loaded take further records; all other batches with
    transactions reject them as ``already_imported``. Once a retry is complete, a further one
    finds every batch loaded and adds nothing. Records that stay rejected are logged with the
    reason that still holds.
    """
    first = store.complete_loads(feed)
    if not first:
        raise ValueError(f"no complete import of {feed!r} to retry")
    retry = f"{feed}, rejects repaired"
    rejects = store.spark.read.parquet(import_log(store, "rejects", first[0])).where(F.col("status").isin(FIELD_REASONS))
    checked = repaired(rejects).withColumn("status", record_status())
    return run_import(checked, store, retry, keys, reopened=None if store.complete_loads(retry) else first[0])
