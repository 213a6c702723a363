"""Merchant names that differ by one typing error.

Three joins on equal text find every pair exactly once, without comparing names with each other: a
character was replaced (both names agree without it), added or removed (one name without the character
is the other), or swapped with its neighbour. Digits tell the branches of a merchant apart, so an error
never changes them; names such as "Shop 1" and "Shop 2" do not even meet.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import materialize


def plain_name(name: str) -> Column:
    """The name without spaces at its ends, A-Z read as a-z."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def named_merchants(store_merchants: DataFrame, records: DataFrame) -> DataFrame:
    """``name, merchants, id``: every name with the number of its merchants and the smallest id."""
    rows = store_merchants.select("id", plain_name("name").alias("name")).unionByName(
        records.select(F.col("merchant_id").alias("id"), plain_name("merchant_name").alias("name"))
    ).where(F.col("name") != "").distinct()
    return rows.groupBy("name").agg(F.count("id").alias("merchants"), F.min("id").alias("id"))


def _at(name: str, place, length=1) -> Column:
    return F.substring(F.col(name), place, F.lit(length))


def _is_digit(char: Column) -> Column:
    return char.between("0", "9")


def similar_pairs(names: DataFrame) -> DataFrame:
    """``a, b`` (a before b) for distinct names of column ``name`` that one typing error turns into each other."""
    places = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    at, end = F.col("at"), F.length("name")
    char, following = _at("name", at), _at("name", at + 1)
    before, after = F.substring(F.col("name"), F.lit(1), at - 1), F.substring(F.col("name"), at + 1, end)
    without = places.select("name", "at", char.alias("char"), following.alias("following"), F.concat(before, after).alias("rest"))
    without = without.where(~_is_digit(F.col("char")))

    one, other = without.select("rest", "at", F.col("name").alias("a")), without.select("rest", "at", F.col("name").alias("b"))
    replaced = one.join(other, ["rest", "at"]).where(F.col("a") < F.col("b")).select("a", "b")

    # In a run of equal characters it doesn't matter which is missing; the last one stands for all.
    shorter = without.where(F.col("char") != F.col("following")).select(F.col("name").alias("long"), F.col("rest").alias("name"))
    added = shorter.join(names.select("name"), "name").select(
        F.least("long", "name").alias("a"), F.greatest("long", "name").alias("b")
    )
    swapped = places.where((at < end) & (char != following) & ~(_is_digit(char) & _is_digit(following))).select(
        F.col("name").alias("a"), F.concat(before, following, char, F.substring(F.col("name"), at + 2, end)).alias("name")
    )
    swapped = swapped.where(F.col("a") < F.col("name")).join(names.select("name"), "name").select("a", F.col("name").alias("b"))
    return replaced.unionByName(added).unionByName(swapped)


def similar_merchants(store_merchants: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of similar names with the merchants that have them. Null and empty names are left out."""
    names = materialize(named_merchants(store_merchants, records))
    pairs = similar_pairs(names)
    for side in ("a", "b"):
        known = names.select(
            F.col("name").alias(side), F.col("merchants").alias(f"merchants_{side}"), F.col("id").alias(f"id_{side}")
        )
        pairs = pairs.join(known, side)
    return pairs.select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "merchants_a", "merchants_b", "id_a", "id_b"
    )
