"""Bounded samples of labelled rows, for fitting a classifier on the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that no model may learn from (by CRC-32 of the id)."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int, on: list[str]) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a label that has fewer.

    Rows are kept by a hash of the columns ``on``, so reruns agree. ``label`` must have few values.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col(label).eqNullSafe(F.lit(value)), min(1.0, per_label / n)).otherwise(chance)
    draw = F.pmod(F.xxhash64(F.lit(seed), *on), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < chance)
