"""Written totals per merchant, transaction date and card type, kept up to date by the imports.

The table is partitioned by transaction date. An update reads the transactions of the new loads only
and rewrites the dates on which they fall. Every date notes the last load it has taken in, so an update
that is repeated after a failure counts nothing twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.plans.reports import settlement_view
from ledgerlane.session import materialize, read_text, staging, write_text
from ledgerlane.sources.store import Store

KEY = ["merchant_id", "transaction_date", "card_type"]
SCHEMA = (
    "merchant_id bigint, card_type string, txn_count bigint, total decimal(28,2), changed_by int, through int, "
    "transaction_date date"
)
# Note of the last load that all dates have taken in. Spark skips names with an underscore.
NOTE = "_through.txt"


def read_totals(store: Store, path: str) -> DataFrame:
    """Totals with ``changed_by``, the last load that changed them (null: none since they were written)."""
    return store.spark.read.schema(SCHEMA).parquet(path).drop("through")


def _write(totals: DataFrame, path: str, mode: str) -> None:
    totals.repartition("transaction_date").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(
        "transaction_date"
    ).parquet(path)


def write_totals(store: Store, path: str) -> None:
    """Write the totals of everything in the store to a new folder."""
    through = store.last_load()
    totals = settlement_view(store.tables()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total")
    )
    _write(
        totals.select("*", F.lit(None).cast("int").alias("changed_by"), F.lit(through).alias("through")),
        path, "errorifexists",
    )
    write_text(store.spark, f"{path}/{NOTE}", str(through))


def refresh_totals(store: Store, path: str) -> int:
    """Take the loads since the last update into the totals; returns the load up to which they stood."""
    before = int(read_text(store.spark, f"{path}/{NOTE}"))
    for load in range(before + 1, store.last_load() + 1):
        with staging(store.spark):
            _take_in(store, path, load)
        write_text(store.spark, f"{path}/{NOTE}", str(load))
    return before


def _take_in(store: Store, path: str, load: int) -> None:
    batches = store.known_batches(load + 1).select(F.col("id").alias("batch_id"), "merchant_id").distinct()
    types = store.table("card_types", load + 1).select(F.col("id").alias("card_type_id"), F.col("name").alias("card_type"))
    added = materialize(
        store.load_rows("transactions", load).withColumnRenamed("date", "transaction_date")
        .join(batches, "batch_id").join(types, "card_type_id").groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total")
        ).withColumn("changed_by", F.lit(load))
    )
    dates = added.select("transaction_date").distinct()
    written = store.spark.read.schema(SCHEMA).parquet(path).join(dates, "transaction_date", "left_semi")
    taken_in = written.where(F.col("through") >= load).select("transaction_date").distinct()
    rows = written.drop("through").unionByName(added).join(taken_in, "transaction_date", "left_anti")
    merged = materialize(rows.groupBy(*KEY).agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total").cast("decimal(28,2)").alias("total"),
        F.max("changed_by").alias("changed_by"),
    ))
    _write(merged.withColumn("through", F.lit(load)), path, "overwrite")
