"""Weighted rendezvous sharding: a record's key and the shards alone decide where it goes.

Each shard draws a number for the record from a hash of the record's key and the shard's
number; the largest draw, weighted, wins. A new shard only adds one more draw, so a record
either stays where it is or moves to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which the rows of one shard are numbered, so that no task holds a whole shard.
SLOT_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key; a shard gets rows in proportion to its weight.

    A shard with weight 0 gets none. A null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shard weights must not be negative, and one must be above 0")
    named = F.coalesce(key.cast("string"), F.lit("\0"))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number above 0 and below 1
            unit = (F.shiftrightunsigned(F.xxhash64(named, F.lit(shard)), 12) + 0.5) / float(1 << 52)
            draws.append(F.struct((F.log(unit) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``: the shard of each row. Equal keys share a shard."""
    return docs.withColumn(name, rendezvous_shard(F.col(key), weights))


def with_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``slot``: the place of each row in its shard, counted from 0 without gaps.

    ``rows`` must have the column ``shard``. Places follow groups of keys by hash, then the key.
    Counts per shard and group (``SLOT_GROUPS`` per shard at most) are summed first, and each
    group is then numbered by itself. Repeated keys get a place each. A column named slot is replaced.
    """
    group = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("\0")), F.lit("slot")), F.lit(SLOT_GROUPS))
    grouped = rows.drop("slot").select(F.struct("*").alias("row"), "shard", F.col(key).alias("key"), group.alias("slot_group"))
    counts = grouped.groupBy("shard", "slot_group").agg(F.count("*").alias("rows_of_group"))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "shard", "slot_group", F.coalesce(F.sum("rows_of_group").over(before), F.lit(0)).alias("group_start")
    )
    within = Window.partitionBy("shard", "slot_group").orderBy("key")
    return (
        grouped.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "slot_group"])
        .select("row.*", (F.col("group_start") + F.col("place")).alias("slot"))
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes among ``shards`` equal shards, and where it would go with one more.

    Returns doc_id, size (UTF-8 bytes of the text and 1; a null text has none), text_crc32
    (that of no bytes for a null text), shard, slot and grown_shard. Only doc_id decides the shard.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = with_shards(sized, [1.0] * shards)
    return with_slots(with_shards(placed, [1.0] * (shards + 1), name="grown_shard"))
