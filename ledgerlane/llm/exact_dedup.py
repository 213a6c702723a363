"""Exact deduplication: frequent texts are settled where they are read, the rest by a shuffle.

A text is known by the SHA-256 of its normalised form. Misra-Gries counters (Spark's
``approx_top_k``) name the digests that may hold a large share of the rows. An exact count
confirms them and finds the row that stays; that table has at most ``FREQUENT`` rows and is
broadcast, so their copies never meet in one task. Every other digest holds fewer than one
row in ``FREQUENT`` and goes through an ordinary shuffle of ids and digests, without texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import materialize

FREQUENT = 1000
COUNTERS = 10 * FREQUENT


def normalized(text: Column) -> Column:
    """The text with each run of white space turned into one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def text_digest(text: Column) -> Column:
    return F.sha2(F.encode(normalized(text), "UTF-8"), 256)


def first_row() -> Column:
    """Of a group's rows the smallest doc_id; nulls come last, and the row number breaks ties."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Every digest that holds at least one row in ``FREQUENT``, with its exact count and first row.

    The counters may name a few rarer digests too; there are never more than ``FREQUENT`` rows.
    """
    top = digests.agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top")
    )
    named = top.select("n", F.explode("top").alias("x")).where(F.col("x.count") * FREQUENT >= F.col("n"))
    return (
        digests.join(F.broadcast(named.select(F.col("x.item").alias("text_sha256"))), "text_sha256")
        .groupBy("text_sha256")
        .agg(first_row().alias("first"), F.count("*").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the row of the same text that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Of equal texts the smallest
    doc_id stays, and of repeated rows only one. A null text counts as empty. A row without a
    doc_id stays only if no equal text has one. Other columns of ``docs`` are not read. An
    empty table gives an empty result.
    """
    digests = materialize(
        docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    frequent = materialize(frequent_digests(digests))
    group = Window.partitionBy("text_sha256")
    settled = digests.join(F.broadcast(frequent), "text_sha256", "left")
    rare = (
        settled.where("first IS NULL")
        .withColumn("first", first_row().over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return (
        settled.where("first IS NOT NULL")
        .unionByName(rare)
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            "text_sha256",
        )
    )
