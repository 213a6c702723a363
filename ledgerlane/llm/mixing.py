"""Mixing sources to target weights, exactly and in shuffled order.

Every source is cut into blocks of documents by hash. The words that a source may give are
filled with whole passes over it and then with blocks in a random order; the last block is cut
between two documents. The blocks drawn are dealt to the output shards by a splitting tree:
each node hands its left half a multivariate hypergeometric share of every source's blocks, so
the shards hold equally many blocks and each is a fair sample of the whole mix. A shard takes
its own blocks, disjoint from all others', and shuffles them by a hash.

Only sources with a block's share of all words are cut up alone, so there are at most
``BLOCKS`` of them. The many small ones are taken source by source in a distributed window
and share a pool of blocks when they are dealt to shards.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import floor

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import materialize

#: Blocks over all sources, besides one for each large source. The table of blocks is broadcast.
BLOCKS = 8192
WORD = r"[^ \t-\r]+"


@dataclass(frozen=True)
class MixSettings:
    share: float = 1.5  # words of the mix, as a share of all words
    most: float = 2.0  # a source gives at most this many times its own words
    shards: int = 16
    seed: int = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_sources(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Words of every source, with weights dealt in turn in code point order, null last."""
    order = F.col("source").asc_nulls_last()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    ranges = materialize(totals.repartitionByRange(order).withColumn("range", F.spark_partition_id()))
    counts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("range", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle)).cast("int"))
    return materialize(ranges.join(F.broadcast(before), "range").select("source", "size", weight.alias("weight")))


def fill_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` shared by weight, none above ``most`` times its size; the excess is shared again."""
    level, free = 0.0, None
    while True:
        over = F.col("weight") * level > most * F.col("size")
        full, weight, left = sources.where("weight > 0").agg(
            F.sum(F.when(over, F.col("size"))), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(~over, 1))
        ).first()
        if left in (0, free):
            return sources.withColumn("target", F.least(F.col("weight") * level, most * F.col("size")))
        level, free = max(0.0, total - most * (full or 0)) / weight, left


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to the shards: a row per shard whose sums differ by one at most."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    total = int(blocks.sum())
    share = total * left // shards
    taken = rng.multivariate_hypergeometric(blocks, share, method="marginals") if total else blocks * 0
    return np.vstack([split_quotas(taken, left, rng), split_quotas(blocks - taken, shards - left, rng)])


def deal_blocks(
    blocks: Mapping[int, Mapping[int, int]], targets: np.ndarray, settings: MixSettings
) -> dict[tuple[int, int], tuple[list[int], int | None, int]]:
    """Draw blocks for every source and deal them to shards.

    ``blocks`` has the words of each block of each source. Returns, for a block, the shards of
    its whole copies and, for the one block of a source that is cut, the shard and the room left.
    """
    rng = np.random.default_rng(settings.seed)
    drawn: list[list[tuple[int, int | None]]] = []
    for source, sizes in sorted(blocks.items()):
        numbers = np.array(sorted(sizes))
        words = np.array([sizes[b] for b in numbers])
        passes, rest = divmod(targets[source], max(int(words.sum()), 1))
        copies: list[tuple[int, int | None]] = [(int(b), None) for _ in range(int(passes)) for b in numbers]
        order = rng.permutation(len(numbers))
        upto = np.cumsum(words[order])
        whole = int(np.searchsorted(upto, rest, side="right")) if rest else 0
        copies += [(int(numbers[k]), None) for k in order[:whole]]
        if rest and whole < len(order):
            copies.append((int(numbers[order[whole]]), int(rest - (upto[whole - 1] if whole else 0))))
        drawn.append([copies[k] for k in rng.permutation(len(copies))])
    quotas = split_quotas(np.array([len(x) for x in drawn], dtype=np.int64), settings.shards, rng)
    out: dict[tuple[int, int], tuple[list[int], int | None, int]] = {}
    for k, source in enumerate(sorted(blocks)):
        for (block, room), shard in zip(drawn[k], np.repeat(np.arange(settings.shards), quotas[:, k]), strict=True):
            shards, cut_shard, cut_room = out.get((source, block), ([], None, 0))
            out[source, block] = (
                (shards, int(shard), room) if room is not None else ([*shards, int(shard)], cut_shard, cut_room)
            )
    return out


def mix_sources(
    docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), settings: MixSettings = MixSettings()
) -> DataFrame:
    """``docs`` with the copies of each document that the mix takes.

    Adds size (words; 0 for a null text), source_size, target (words its source should give),
    taken (words the mix takes of it, repeats counted) and copies: an array with the shard and
    the place key of each copy, empty if it is left out. Columns of these names are replaced. A
    null source is a source. Documents are taken whole, so a source misses its target by half
    a document at most. Repeated rows are decided together. An empty table gives an empty one.
    Reruns agree: only the rows and the seed decide.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct(*docs.drop("size", "source_size", "target", "taken", "copies").columns).alias("row"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "doc_id", "text"), 1).alias("order_key"),
    )
    sizes = materialize(keyed.select("source", "size", "order_key"))
    weighted = weighted_sources(sizes, cycle)
    all_words = weighted.agg(F.sum("size")).first()[0] or 0
    filled = fill_targets(weighted, settings.share * all_words, settings.most).select(
        F.col("source").alias("known_source"), F.col("size").alias("source_size"), "target"
    )
    is_large = F.col("source_size") * BLOCKS >= max(all_words, 1)
    large = sorted(filled.where(is_large).collect(), key=lambda r: (r.known_source is None, r.known_source or ""))
    small = filled.where(~is_large)
    small_words, n_small = small.agg(F.sum("source_size"), F.count(F.lit(1))).first()
    sources = spark.createDataFrame(
        [(i, *r, 1 + BLOCKS * r.source_size // all_words) for i, r in enumerate(large)],
        "source_no int, known_source string, source_size long, target double, n_blocks int",
    )
    same_source = F.col("source").eqNullSafe(F.col("known_source"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (
            rows.join(F.broadcast(sources), same_source)
            .withColumn("block", (F.col("order_key") % F.col("n_blocks")).cast("int"))
            .drop("known_source", "n_blocks")
        )

    blocks: dict[int, dict[int, int]] = {}
    for r in in_blocks(sizes).groupBy("source_no", "block").agg(F.sum("size").alias("size")).collect():
        blocks.setdefault(r.source_no, {})[r.block] = r["size"]
    # The pool has a shard for every copy that a document may have.
    pool, most_copies = len(large), floor(settings.most) + 1
    n_pooled = 1 + BLOCKS * (small_words or 0) // max(all_words, 1) if n_small else 0
    if n_pooled:
        blocks[pool] = dict.fromkeys(range(n_pooled), 1)
    dealt = deal_blocks(blocks, np.array([r.target for r in large] + [float(most_copies * n_pooled)]), settings)

    # The documents of a source's cut block are taken in the order of their keys until the room
    # is filled as closely as whole documents can.
    cuts = spark.createDataFrame(
        [(s, b, room) for (s, b), (_, shard, room) in dealt.items() if shard is not None],
        "source_no int, block int, room long",
    )
    upto = Window.partitionBy("source_no").orderBy("order_key")
    last = {
        r.source_no: r.last
        for r in in_blocks(sizes)
        .join(F.broadcast(cuts), ["source_no", "block"])
        .groupBy("source_no", "room", "order_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(upto))
        .where("upto - size / 2 <= room")
        .groupBy("source_no")
        .agg(F.max("order_key").alias("last"))
        .collect()
    }
    plan = spark.createDataFrame(
        [(s, b, shards, cut, last.get(s, -1)) for (s, b), (shards, cut, _) in dealt.items()],
        "source_no int, block int, whole array<int>, cut_shard int, last_key long",
    )
    taken_in_cut = F.col("cut_shard").isNotNull() & (F.col("order_key") <= F.col("last_key"))
    shards = F.concat(
        F.coalesce("whole", F.array().cast("array<int>")),
        F.when(taken_in_cut, F.array("cut_shard")).otherwise(F.array().cast("array<int>")),
    )
    mixed = in_blocks(keyed).join(F.broadcast(plan), ["source_no", "block"], "left").withColumn("shards", shards)
    out = with_copies(mixed)
    if not n_pooled:
        return out

    def of_small(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(sources), same_source, "left_anti")

    takes = small_takes(of_small(sizes), small)
    pooled = plan.where(F.col("source_no") == pool).select("block", "whole")
    first = F.pmod(F.xxhash64("order_key"), F.lit(most_copies))
    copies = F.col("passes") + F.when(F.col("order_key") <= F.col("last_key"), 1).otherwise(0)
    turned = F.transform("whole", lambda _, i: F.get("whole", ((first + i) % most_copies).cast("int")))
    rest = (
        of_small(keyed)
        .join(takes, same_source)
        .withColumn("block", (F.col("order_key") % n_pooled).cast("int"))
        .join(F.broadcast(pooled), "block")
        .withColumn("shards", F.slice(turned, F.lit(1), copies))
    )
    return out.unionByName(with_copies(rest))


def small_takes(sizes: DataFrame, small: DataFrame) -> DataFrame:
    """For each small source the whole passes over it and the last key of a further, partial one.

    A source has fewer rows with words than words, so its window stays below a block's share of
    all words. Rows without words are left out, as they fill no room.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    small = small.withColumn("passes", passes).withColumn("room", F.expr("target - passes * source_size"))
    upto = F.sum("size").over(Window.partitionBy("known_source").orderBy("order_key"))
    last = (
        sizes.where("size > 0")
        .join(small.select("known_source", "room"), F.col("source").eqNullSafe(F.col("known_source")))
        .groupBy("known_source", "room", "order_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", upto)
        .where("upto - size / 2 <= room")
        .groupBy(F.col("known_source").alias("cut_source"))
        .agg(F.max("order_key").alias("last_key"))
    )
    return small.join(last, F.col("known_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "room")


def with_copies(rows: DataFrame) -> DataFrame:
    """The original row with the figures of its mix; ``shards`` has the shard of each copy."""
    place = F.transform(
        "shards", lambda shard, i: F.struct(shard.alias("shard"), F.xxhash64("order_key", i).alias("place"))
    )
    return rows.withColumn("copies", place).select(
        "row.*", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "copies"
    )


def mixed_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy in the mix, with ``shard`` and ``place``: sort a shard by it to shuffle it.

    Columns of these names are replaced.
    """
    return mixed.drop("shard", "place").where(F.size("copies") > 0).select("*", F.inline("copies")).drop("copies")
