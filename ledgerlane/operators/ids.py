"""Consecutive ids in a given order without funnelling rows through one task.

A window ordered over a whole table (``row_number().over(Window.orderBy(c))``)
moves every row into a single partition. Instead the ordering key is cut into
at most ``MAX_BUCKETS`` contiguous ranges; each range is numbered by its own
window task, and a running total over the per-range counts (a table of at most
``MAX_BUCKETS`` rows, so its broadcast has a proven size bound) gives each range
its offset. Because the ordering key is unique, a range holds at most
``ceil(span / MAX_BUCKETS)`` rows, however the data is skewed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 16


def number_in_order(df: DataFrame, order_col: str, start: int, out: str) -> DataFrame:
    """Add ``out`` = start, start + 1, ... following ascending unique ``order_col``.

    ``order_col`` must be a non-null, unique integral column. The input is read
    twice (once for the range counts), so pass a materialized DataFrame.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    width = max(1, -(-(hi - lo + 1) // MAX_BUCKETS))
    keyed = df.withColumn("_range", F.expr(f"({order_col} - {lo}) div {width}"))
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        keyed.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.lit(start - 1) + F.col("_before") + rank).cast("bigint"))
        .drop("_range", "_before")
    )


def segmented_scan(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out: str,
    how: str = "sum",
    width: int = 65536,
) -> DataFrame:
    """Exclusive running ``sum`` or ``max`` of ``value_col`` within each group.

    Rows of a group are ordered by the integral ``order_col`` (for example a line
    number). The scan runs in two levels: per-range partial results over ranges
    of ``width`` consecutive order values, a running total over the (small)
    per-range table of each group, then a window inside each range. One group
    (a huge file, say) is therefore spread over many tasks.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    rng = F.floor(F.col(order_col) / F.lit(width))
    keyed = df.withColumn("_seg", rng)
    seg = keyed.groupBy(*group_cols, "_seg").agg(agg(value_col).alias("_part"))
    prior = Window.partitionBy(*group_cols).orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seg = seg.select(*group_cols, "_seg", agg("_part").over(prior).alias("_seg_before"))
    inside = Window.partitionBy(*group_cols, "_seg").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = agg(value_col).over(inside)
    if how == "sum":
        combined = F.coalesce(F.col("_seg_before"), F.lit(0)) + F.coalesce(within, F.lit(0))
    else:
        combined = F.greatest(F.col("_seg_before"), within)
    return (
        keyed.join(seg, [*group_cols, "_seg"])
        .withColumn(out, combined)
        .drop("_seg", "_seg_before")
    )
