"""Refunds and the sales that they reverse.

A refund takes the latest earlier sale of the same merchant, card and amount that no other refund has
taken. Read in order, sales and refunds are then opening and closing brackets. With a running balance
(a sale adds one, a refund takes one away), the two brackets of a pair stand on the same level, and on
one level sales and refunds take turns. So the sale of a refund is the row before it on its level.

One card may hold a large share of all rows. Groups are therefore cut into stretches of ids and dates:
balances and neighbours are found within a stretch, and only its sums, and the first and last row of
each level, are compared with those of other stretches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import materialize

GROUP = ["merchant_id", "card_number", "size"]
STRETCH = ["date", "source", "block"]
# Consecutive ids of one date that form a stretch.
BLOCK_IDS = 1 << 16

# The sources in the order in which their transactions of one day count.
STORED, STAGED = "stored", "staged"


def all_transactions(store: dict[str, DataFrame], staged: DataFrame) -> DataFrame:
    """Stored and staged transactions as ``source, id, merchant_id, card_number, date, amount``."""
    batches = store["batches"].select(F.col("id").alias("batch_id"), "merchant_id").distinct()
    columns = ["id", "merchant_id", "card_number", "date", "amount"]
    stored = store["transactions"].join(batches, "batch_id").select(F.lit(STORED).alias("source"), *columns)
    new = staged.withColumnsRenamed({"record_id": "id", "transaction_date": "date"})
    return stored.unionByName(new.select(F.lit(STAGED).alias("source"), *columns))


def _neighbours(rows: DataFrame, within: list[str]) -> DataFrame:
    """Give every refund the sale right before it, if any, and every sale whether a refund follows."""
    order = Window.partitionBy(*within).orderBy("date", F.col("source") == STAGED, "id")
    before = F.lag(F.when(~F.col("refund"), F.struct("source", "id", "date"))).over(order)
    return rows.withColumn("sale", F.when(F.col("refund"), before)).withColumn(
        "taken", ~F.col("refund") & F.coalesce(F.lead("refund").over(order), F.lit(False))
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """One row per refund (amount below 0) with its sale, or nulls where none is left.

    Refunds without a card number match nothing. Rows without an amount, or with amount 0, are left out.
    """
    sized = transactions.withColumn("size", F.abs("amount")).withColumn("refund", F.col("amount") < 0)
    refunds = sized.where("refund")
    wanted = refunds.select(*GROUP).distinct()
    rows = materialize(
        sized.where(F.col("size") > 0).join(wanted, GROUP, "left_semi")
        .withColumn("block", F.floor(F.col("id") / BLOCK_IDS))
        .withColumn("step", F.when(F.col("refund"), -1).otherwise(1))
    )
    earlier = Window.partitionBy(*GROUP).orderBy("date", F.col("source") == STAGED, "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = rows.groupBy(*GROUP, *STRETCH).agg(F.sum("step").alias("sum")).select(
        *GROUP, *STRETCH, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start")
    )
    here = Window.partitionBy(*GROUP, *STRETCH).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("start") + F.sum("step").over(here)
    # A sale stands on the level that it reaches, a refund on the one that it leaves.
    levels = rows.join(sums, [*GROUP, *STRETCH]).withColumn("level", balance + F.col("refund").cast("int"))
    near = materialize(_neighbours(levels, [*GROUP, *STRETCH, "level"]).drop("start", "step"))
    found = near.where("refund AND sale IS NOT NULL")
    open_rows = near.where("sale IS NULL AND NOT taken").drop("sale", "taken")
    far = _neighbours(open_rows, [*GROUP, "level"]).where("refund")
    no_card = refunds.where(F.col("card_number").isNull() | F.col("merchant_id").isNull())
    columns = ["source", "id", "date", "sale"]
    matched = found.select(*columns).unionByName(far.select(*columns)).unionByName(
        no_card.withColumn("sale", F.lit(None)).select(*columns)
    )
    return matched.select(
        F.col("source").alias("refund_source"), F.col("id").alias("refund_id"), F.col("sale.source").alias("sale_source"),
        F.col("sale.id").alias("sale_id"), F.date_diff("date", "sale.date").alias("days"),
    )
