"""Repair of batches of which the store holds only a part."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane import schema as S
from ledgerlane.functions import fields as FX
from ledgerlane.operators.ids import number_in_order
from ledgerlane.plans.importer import KEY, TYPE_COLUMNS, type_ids, typed
from ledgerlane.session import materialize


@dataclass
class Reload:
    """The repaired tables, and the records stored with their ids."""

    tables: dict[str, DataFrame]
    stored: DataFrame


def partly_stored(records: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """Keys and ``batch_id`` of stored batches with fewer transactions than ``records`` has for them."""
    sent = records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("records"))
    ids = store["batches"].groupBy(
        F.col("date").alias("bdate"), F.col("ref_num").alias("ref"), F.col("merchant_id").alias("mid")
    ).agg(F.min("id").alias("batch_id"))
    matched = materialize(sent.join(ids, KEY))
    held = store["transactions"].join(matched.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("held")
    )
    short = F.coalesce("held", F.lit(0)) < F.col("records")
    return matched.join(held, "batch_id", "left").where(short).select(*KEY, "batch_id")


def reload_partial_batches(records: DataFrame, store: dict[str, DataFrame]) -> Reload:
    """Replace the transactions of partly stored batches by all records sent for them.

    ``records`` are checked feed records with ``status`` and ``ord``; only valid ones count. New
    transactions are numbered after the largest stored id, in feed order. Type names match as in an
    import, and new ones are added. All other stored rows stay.
    """
    valid = materialize(typed(records.where(F.col("status") == S.OK)))
    partial = materialize(partly_stored(valid, store))
    again = materialize(valid.join(partial, KEY))
    largest = {n: store[n].agg(F.max("id")).first()[0] or 0 for n in ("card_types", "transaction_types", "transactions")}
    types = type_ids(again, {kind: store[kind] for kind in TYPE_COLUMNS}, largest)
    stored = number_in_order(again, "ord", largest["transactions"] + 1, "transaction_id")
    for kind, out in (("card_types", "card_type_id"), ("transaction_types", "type_id")):
        ids = types.where(F.col("kind") == kind).select("spelling", F.col("id").alias(out))
        stored = stored.withColumn("spelling", FX.empty_if_null(TYPE_COLUMNS[kind])).join(ids, "spelling", "left")
    stored = materialize(stored.drop("spelling"))
    kept = store["transactions"].join(partial.select("batch_id"), "batch_id", "left_anti")
    rows = stored.select(
        F.col("transaction_id").alias("id"), "batch_id", "type_id", "card_type_id", F.col("tdate").alias("date"),
        "card_number", F.col("amt").alias("amount"),
    )
    new = types.where(F.col("new_name").isNotNull()).select("kind", "id", F.col("new_name").alias("name")).distinct()
    tables = {
        **store,
        **{kind: store[kind].unionByName(new.where(F.col("kind") == kind).drop("kind")) for kind in TYPE_COLUMNS},
        "transactions": kept.unionByName(rows),
    }
    return Reload(tables, stored)
