"""Seeded synthetic feeds for load tests, generated in parallel from ``spark.range``.

Record ``i`` (1-based) belongs to key ``k = 1 + i div 5``: every fifth record
starts a new merchant, batch reference and batch date, so a feed of n records
has about n / 5 single-batch merchants. Every other value is drawn from a
64-bit hash of (seed, field, i) or (seed, field, k), so a value depends only
on its position and the seed, never on partitioning, and any range of records
can be regenerated on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import schema as S

# Card brand names written into both type columns of a synthetic feed.
CARD_BRANDS = ("Visa", "MasterCard", "American Express", "Discover Card")


def _draw(seed: int, field: str, key: Column, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(modulus))


def generate_feed(spark: SparkSession, records: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``records`` synthetic feed records: ``record_id`` and the nine text fields."""
    i = F.col("id")
    k = F.lit(1) + F.expr("id div 5")
    brands = F.array(*[F.lit(b) for b in CARD_BRANDS])
    day = F.date_add(F.lit("2015-01-01").cast("date"), _draw(seed, "date", k, 3650).cast("int"))
    digits = F.lpad(_draw(seed, "card", i, 10**16).cast("string"), 16, "0")
    return spark.range(1, records + 1, numPartitions=partitions).select(
        i.alias("record_id"),
        k.cast("string").alias("merchant_id"),
        F.concat(F.lit("Merchant #"), (_draw(seed, "name", i, 1_000_000) + 1).cast("string")).alias("merchant_name"),
        F.date_format(day, "yyyy-MM-dd").alias("batch_date"),
        k.cast("string").alias("batch_ref_num"),
        F.date_format(day, "yyyy-MM-dd").alias("transaction_date"),
        F.element_at(brands, (_draw(seed, "ttype", i, len(CARD_BRANDS)) + 1).cast("int")).alias("transaction_type"),
        F.element_at(brands, (_draw(seed, "ctype", i, len(CARD_BRANDS)) + 1).cast("int")).alias("card_type"),
        digits.alias("card_number"),
        (_draw(seed, "amount", i, 1000) + 1).cast("string").alias("amount"),
    )


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Write a feed as CSV: default header, every field quoted, CRLF line ends.

    Values are written exactly (no trimming); each task writes its own part
    file, so the feed is a folder of CSV files that share one layout.
    """
    renamed = feed.select(*[F.col(f).alias(h) for f, h in zip(S.FIELDS, S.DEFAULT_HEADERS)])
    (
        renamed.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
