"""Exact Jaccard self-join of word-shingle sets, and the groups that its links form.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity
of at least 75 %. Sets that are equal count as one. The join is size-aware:

- Small sets enumerate the subsets of the size that a link needs; linked sets share one.
- Large sets scan inverted lists. Of the lists of a set, only the rarest quarter and one more
  can be needed to meet every partner.
- The size at which a set stops being small is the one with the lowest cost on these data.

Before that, every shingle's number of sets is counted exactly, in ranges of the hash space. A
set links with nothing if less than 75 % of its shingles occur elsewhere; such sets, nearly
all of them, go no further. Sets that meet in a subset or list form clusters. Sets are
compared only within a cluster, in units of bounded size. In a cluster larger than a unit, sets
that link with a common pivot are settled by that one comparison; only the others are
compared with the whole cluster.

Sets are known by 64-bit hashes, shingles by 32 bits of theirs and the range of the hash space that they fall in.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.components import connected_components
from ledgerlane.llm.words import distinct, mix, shingle_hashes, text_words
from ledgerlane.session import materialize

PERCENT = 75
#: Shingles that are counted together in one group, about.
RANGE_SHINGLES = 1 << 21
#: Shingles of the sets that are compared together in one group, about.
UNIT_SHINGLES = 1 << 20
#: A shingle in more than this share of the documents is listed apart, so that no group holds all of them.
COMMON_SHARE = 0.01
#: Sets above this size are never small: their subsets would be too many.
LARGEST_SMALL = 12

_U = np.uint64


def needed(size: int) -> int:
    """The least overlap of a set of this size with any set that it links with."""
    return -(-PERCENT * size // 100)


def shingle_set(words: np.ndarray) -> np.ndarray:
    return distinct(shingle_hashes(words))


def set_id(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles ^ _U(0x5851F42D4C957F2D)), keepdims=True)
    return int(mix(total ^ _U(len(shingles))).astype(np.int64)[0])


def _chunks(texts: list[str | None], most: int = 1 << 21) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of consecutive texts, as many as hold about ``most`` shingles."""
    start, held, total = 0, [], 0
    for i, words in text_words(texts):
        held.append(shingle_set(words))
        total += len(held[-1])
        if total >= most:
            yield start, held
            start, held, total = i + 1, [], 0
    if held:
        yield start, held


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each document, and one for each shingle that is common in a chunk."""
    for batch in batches:
        for start, sets in _chunks(batch["text"].tolist()):
            ids = [set_id(s) if len(s) else None for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[start : start + len(sets)].array,
                    "text_key": batch["text_key"].iloc[start : start + len(sets)].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_id": pd.array(ids, dtype="Int64"),
                    "common": None,
                }
            )
            firsts = {i: s for i, s in zip(ids, sets, strict=True) if i is not None}
            if firsts:
                found = np.sort(np.concatenate(list(firsts.values())))
                at = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                times = np.diff(np.append(at, len(found)))
                often = times >= max(2, COMMON_SHARE / 2 * len(firsts))
                yield pd.DataFrame(
                    {
                        "doc_id": None,
                        "text_key": None,
                        "n_shingles": times[often].astype(np.int64),
                        "set_id": None,
                        "common": found[at[often]].astype(np.int64),
                    }
                )


def describe_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """doc_id, text_key, n_shingles and set_id (null for an empty set) of each row; the common shingles.

    There are at most ``mean set size / (COMMON_SHARE / 2)`` common shingles, however many documents.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_shingles long, set_id long, common long"
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = materialize(keyed.mapInPandas(_describe, schema))
    sets = rows.where("common IS NULL").drop("common")
    least = COMMON_SHARE / 2 * sets.count()
    counts = rows.where("common IS NOT NULL").groupBy("common").agg(F.sum("n_shingles").alias("n"))
    common = counts.where(F.col("n") >= max(least, 2)).select("common").collect()
    found = np.array([r.common for r in common], dtype=np.int64).astype(_U)
    return sets, np.sort(found)


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _pack(owners: np.ndarray, shingles: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Shingles that are sorted by owner, as ids, sizes and lengths of their sets and the shingles themselves."""
    starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    own, lengths = owners[starts], np.diff(np.append(starts, len(owners))).astype(np.uint32)
    return ids[own].tobytes(), sizes[own].tobytes(), lengths.tobytes(), shingles.tobytes()


def _unpack(rows: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of packed rows and their sizes, and owner (as a place among them) and hash of each shingle."""
    ids, sizes, lengths, shingles = (
        np.frombuffer(b"".join(rows[c]), t) for c, t in zip(_PACKED, (np.int64, np.uint32, np.uint32, kind), strict=True)
    )
    different, place = np.unique(ids, return_inverse=True)
    size = np.zeros(len(different), np.uint32)
    np.maximum.at(size, place, sizes)
    return different, size, np.repeat(place, lengths), shingles


_PACKED = ["ids", "sizes", "lengths", "shingles"]
_PACKED_SCHEMA = "ids binary, sizes binary, lengths binary, shingles binary"


def _deal(common: np.ndarray, ranges: int):
    """Deal the shingles of each chunk's different sets to ranges of the hash space.

    A row has the shingles of a chunk that fall in one range, with their sets. The size of a set
    goes with its first shingles; elsewhere it is 0. Common shingles go to one range a chunk, as
    they are; they use fewer ranges, so that copies of a set meet there.
    """
    few = 1 + int(ranges**0.5)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, sets in _chunks(batch["text"].tolist()):
                different = {set_id(s): s for s in sets if len(s)}
                if not different:
                    continue
                ids = np.array(list(different), dtype=np.int64)
                sizes = np.array([len(s) for s in different.values()], dtype=np.uint32)
                shingles = np.concatenate(list(different.values()))
                owners = np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
                # The range in the upper half, 32 more bits of the hash in the lower half
                keys = ((shingles >> _U(32)) * _U(ranges) >> _U(32) << _U(32)) | (shingles & _U(0xFFFFFFFF))
                often = _is_in(shingles, common)
                rows = []
                if often.any():
                    rows.append((int(ids[0]) % few % ranges, True, *_pack(owners[often], keys[often], ids, sizes)))
                keys, owners = keys[~often], owners[~often]
                place = (keys >> _U(32)).astype(np.uint32)
                order = np.argsort(place, kind="stable")
                ends = np.searchsorted(place[order], np.arange(ranges + 1))
                low, owners = keys[order].astype(np.uint32), owners[order]
                for r in np.flatnonzero(np.diff(ends)):
                    part = slice(ends[r], ends[r + 1])
                    rows.append((int(r), False, *_pack(owners[part], low[part], ids, sizes)))
                    sizes[owners[part]] = 0
                yield pd.DataFrame(rows, columns=["range", "common", *_PACKED])

    return deal


def _count(ranges: int):
    """Of one range, find the shingles of each set that are in other sets too, and in how many.

    They are dealt to as many groups of sets as there are ranges, a row for each group.
    """

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []

        def deal_out(ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, shingles: np.ndarray, times: np.ndarray) -> None:
            lengths = np.bincount(owner, minlength=len(ids)).astype(np.uint32)
            group = (ids.view(_U) % _U(ranges)).astype(np.int64)
            for r in np.unique(group[(lengths > 0) | (sizes > 0)]):
                own = (group == r) & ((lengths > 0) | (sizes > 0))
                part = own[owner]
                packed = (ids[own], sizes[own], lengths[own], shingles[part], times[part])
                out.append((int(r), *(x.tobytes() for x in packed)))

        often = rows[rows["common"]]
        if len(often):
            ids, sizes, owner, shingles = _unpack(often, _U)
            order = np.lexsort((shingles, owner))
            owner, shingles = owner[order], shingles[order]
            first = np.append(True, (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1]))
            deal_out(ids, sizes, owner[first], shingles[first], np.full(first.sum(), 0xFFFFFFFF, np.uint32))
        usual = rows[~rows["common"]]
        if len(usual):
            ids, sizes, owner, shingles = _unpack(usual, np.uint32)
            pairs = distinct((shingles.astype(_U) << _U(32)) | owner.astype(_U))
            shingles, owner = pairs >> _U(32), (pairs & _U(0xFFFFFFFF)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
            times = np.diff(np.append(starts, len(shingles)))
            times = np.repeat(times, times).astype(np.uint32)
            kept = np.flatnonzero(times > 1)
            kept = kept[np.argsort(owner[kept], kind="stable")]
            deal_out(ids, sizes, owner[kept], shingles[kept] | (_U(key[0]) << _U(32)), times[kept])
        return pd.DataFrame(out, columns=["group", *_PACKED, "counts"])

    return count


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a group of sets, those with enough shingles that occur elsewhere, each in a row."""
    ids, sizes, owner, shingles = _unpack(rows, _U)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
    order = np.lexsort((shingles, owner))
    owner, shingles, counts = owner[order], shingles[order], counts[order]
    # The common shingles of a set may come from several ranges.
    first = np.append(True, (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1]))[: len(owner)]
    owner, shingles, counts = owner[first], shingles[first], counts[first]
    ends = np.cumsum(np.bincount(owner, minlength=len(ids)))
    out = []
    for k, (size, start, end) in enumerate(zip(sizes.tolist(), np.append(0, ends[:-1]), ends, strict=True)):
        if (end - start) * 100 >= size * PERCENT:
            out.append((ids[k], size, shingles[start:end].tobytes(), counts[start:end].tobytes()))
    return pd.DataFrame(out, columns=["set_id", "size", "shingles", "counts"])


def linkable_sets(docs: DataFrame, common: np.ndarray, ranges: int) -> DataFrame:
    """The sets that may link with another one, each with its shingles that occur elsewhere.

    Returns set_id, size (of the whole set), shingles (those shared, packed, ascending) and
    counts (the number of sets each is in, packed). Both shuffles move packed groups, so the
    number of their rows does not follow the number of sets.
    """
    dealt = docs.select("text").mapInPandas(_deal(common, ranges), f"range int, common boolean, {_PACKED_SCHEMA}")
    counted = dealt.groupBy("range").applyInPandas(_count(ranges), f"group int, {_PACKED_SCHEMA}, counts binary")
    return counted.groupBy("group").applyInPandas(_gather, "set_id long, size long, shingles binary, counts binary")


def list_keys(size: int, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The inverted lists in which a set meets all partners: its rarest shingles.

    Shingles that no other set has are the rarest of all and use up places, but have no list.
    """
    places = size - needed(size) + 1 - (size - len(shingles))
    return shingles[np.lexsort((shingles, counts))][:places]


def subset_keys(size: int, shingles: np.ndarray, largest: int) -> np.ndarray:
    """A key for each subset that a small set must share with a partner of its own size or above."""
    keys = [np.zeros(0, _U)]
    for partner in range(size, min(largest, size * 100 // PERCENT) + 1):
        if needed(partner) <= len(shingles):
            subsets = np.array(list(combinations(mix(shingles), needed(partner))), dtype=_U)
            keys.append(mix(subsets.sum(axis=1, dtype=_U) + _U(partner)))
    return np.concatenate(keys)


def _unpacked(batch: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    columns = (batch[c] for c in ("set_id", "size", "shingles", "counts"))
    for i, size, shingles, counts in zip(*columns, strict=True):
        yield i, size, np.frombuffer(shingles, _U), np.frombuffer(counts, np.uint32)


def _costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for _, size, shingles, counts in _unpacked(batch):
            scanned = np.sort(counts)[: len(list_keys(size, shingles, counts))].sum(dtype=np.float64)
            partners = range(size, size * 100 // PERCENT + 1)
            rows.append((size, scanned, float(sum(comb(len(shingles), needed(b)) for b in partners))))
        yield pd.DataFrame(rows, columns=["size", "scanned", "subsets"])


def small_boundary(sets: DataFrame) -> int:
    """The largest size at which enumerating subsets costs less than scanning lists; 0 if none does."""
    small = sets.where(F.col("size") <= LARGEST_SMALL).mapInPandas(_costs, "size long, scanned double, subsets double")
    sums = small.groupBy("size").agg(F.sum("scanned").alias("scanned"), F.sum("subsets").alias("subsets")).collect()

    def cost(largest: int) -> float:
        # Small sets that may meet a large one need their lists too.
        enumerated = sum(r["subsets"] for r in sums if r["size"] <= largest)
        return enumerated + sum(r["scanned"] for r in sums if r["size"] >= needed(largest + 1))

    return min(range(LARGEST_SMALL + 1), key=cost)


def meeting_keys(sets: DataFrame, largest_small: int) -> DataFrame:
    """key and set_id: sets that link have a key in common."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, _U)]
            for i, size, shingles, counts in _unpacked(batch):
                if size <= largest_small:
                    keys.append(subset_keys(size, shingles, largest_small))
                    ids.append(np.full(len(keys[-1]), i, np.int64))
                if size >= needed(largest_small + 1):
                    keys.append(list_keys(size, shingles, counts))
                    ids.append(np.full(len(keys[-1]), i, np.int64))
            yield pd.DataFrame({"key": np.concatenate(keys).astype(np.int64), "set_id": np.concatenate(ids)})

    return sets.mapInPandas(meet, "key long, set_id long")


def meeting_clusters(keys: DataFrame) -> DataFrame:
    """set_id and cluster of the sets that meet another one under some key."""
    first = keys.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b <> last")
    links = keys.join(first, "key").select(F.col("set_id").alias("a"), "b").where("a <> b")
    return connected_components(links).select(F.col("id").alias("set_id"), F.col("component").alias("cluster"))


def linked(overlap: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * overlap >= PERCENT * (size + sizes - overlap)


def _meet_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        columns = (batch[c] for c in ("size", "shingles", "pivot_size", "pivot_shingles"))
        settled = []
        for size, own, pivot_size, pivot in zip(*columns, strict=True):
            overlap = np.count_nonzero(_is_in(np.frombuffer(own, _U), np.frombuffer(pivot, _U)))
            settled.append(bool(linked(overlap, size, pivot_size)))
        yield batch.drop(columns=["pivot_size", "pivot_shingles"]).assign(settled=settled)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the probes and the members of each cluster in a unit.

    They hold every group together but do not repeat what earlier ones say already.
    """
    out = [np.zeros((0, 2), np.int64)]
    for _, cluster in rows.groupby("cluster", sort=False):
        out += _links(cluster[cluster["member"]], cluster[cluster["probe"]])
    return pd.DataFrame(np.concatenate(out), columns=["a", "b"])


def _links(members: pd.DataFrame, probes: pd.DataFrame) -> Iterator[np.ndarray]:
    sets = [np.frombuffer(x, _U) for x in members["shingles"]]
    if not sets or not len(probes):
        return
    sizes = members["size"].to_numpy(np.int64)
    # A member that linked with its pivot belongs with all others that did.
    group = np.where(members["settled"], members["pivot"], members["set_id"]).astype(np.int64)
    listed = np.concatenate(sets)
    order = np.argsort(listed, kind="stable")
    listed, owner = listed[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    for i, size, shingles in zip(probes["set_id"], probes["size"], probes["shingles"], strict=True):
        own = np.frombuffer(shingles, _U)
        starts = np.searchsorted(listed, own, side="left")
        lengths = np.searchsorted(listed, own, side="right") - starts
        scanned = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(owner[scanned], minlength=len(sets))
        met = distinct(group[linked(overlap, size, sizes)])
        if len(others := met[met != i]):
            yield np.stack([np.full(len(others), i, np.int64), others], axis=1)
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]


def verified_links(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) between sets, enough of them to hold every group together."""
    held = F.octet_length("shingles") / 8
    rows = materialize(sets.drop("counts").join(clusters, "set_id").withColumn("held", held))
    # The pivot is the set with the largest share of shingles that others have too: their origin.
    origin = F.max(F.struct(F.col("held") / F.col("size"), "held", "set_id"))["set_id"]
    totals = materialize(rows.groupBy("cluster").agg(F.sum("held").alias("total"), origin.alias("pivot")))
    units = 1 + int((totals.where(F.col("total") <= UNIT_SHINGLES).agg(F.sum("total")).first()[0] or 0) / UNIT_SHINGLES)

    whole = rows.join(totals.where(F.col("total") <= UNIT_SHINGLES), "cluster").select(
        "set_id", "size", "shingles", "cluster", F.lit(None).cast("long").alias("pivot"), F.lit(False).alias("settled"),
        F.pmod(F.xxhash64("cluster"), F.lit(units)).alias("unit"), F.lit(True).alias("member"), F.lit(True).alias("probe"),
    )

    large = totals.where(F.col("total") > UNIT_SHINGLES)
    pivots = rows.join(large, (rows["set_id"] == large["pivot"])).select(
        large["cluster"], "pivot", "total", F.col("size").alias("pivot_size"), F.col("shingles").alias("pivot_shingles")
    )
    met = materialize(
        rows.join(pivots, "cluster")
        .select("set_id", "size", "shingles", "cluster", "pivot", "total", "held", "pivot_size", "pivot_shingles")
        .mapInPandas(
            _meet_pivot,
            "set_id long, size long, shingles binary, cluster long, pivot long, total double, held double, settled boolean",
        )
    )
    left = met.where("NOT settled").groupBy("cluster").agg(F.sum("held").alias("left"))
    grid = met.join(left, "cluster").withColumns(
        {
            "columns": F.ceil(F.col("total") / UNIT_SHINGLES).cast("int"),
            "lines": F.ceil(F.col("left") / UNIT_SHINGLES).cast("int"),
        }
    )
    own_column, own_line = (F.pmod(F.xxhash64("set_id"), F.col(c)) for c in ("columns", "lines"))
    members = grid.select("*", own_column.alias("column"), F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("line"))
    probes = grid.where("NOT settled").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), own_line.alias("line")
    )
    split = members.withColumn("member", F.lit(True)).unionByName(probes.withColumn("member", F.lit(False)))
    split = split.withColumn("unit", F.xxhash64("cluster", "column", "line")).withColumn("probe", ~F.col("member"))

    compared = whole.unionByName(split.select(whole.columns)).groupBy("unit").applyInPandas(_compare, "a long, b long")
    return compared.unionAll(met.where("settled AND set_id <> pivot").select("set_id", "pivot"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the group of documents that links hold together.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id of the
    group. A text of fewer than five words has its whole sequence as one shingle. A null text
    or one without words has no shingle, links with nothing and is a group of its own, as is a
    document without partner. Repeated rows link with each other. A row without a doc_id links
    as others do, but its id names no group; a group in which no row has one has a null
    component_id. group_key tells the groups apart all the same; text_key is a hash of the text.
    Other columns are not read.
    """
    described, common = describe_sets(docs)
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    sets = materialize(linkable_sets(docs, common, 1 + total // RANGE_SHINGLES))
    clusters = meeting_clusters(meeting_keys(sets, small_boundary(sets)))
    groups = connected_components(verified_links(sets, clusters)).withColumnRenamed("id", "set_id")
    first = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    grouped = materialize(first.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return described.join(grouped.join(smallest, "component"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("component").alias("group_key"),
        "text_key",
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id.

    Rows without shingles all stay, but of rows that repeat both doc_id and text only one does.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    groups = similar_groups(docs)
    kept = groups.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(row).alias("kept")).select("kept.*")
    kept = kept.unionByName(groups.where("group_key IS NULL").select(row.alias("kept")).select("kept.*").distinct())
    names = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    number = Window.partitionBy("kept_key", "kept_id").orderBy(F.lit(0))
    return (
        docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
        .join(names, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_key") == F.col("kept_key")))
        .withColumn("number", F.row_number().over(number))
        .where("number = 1")
        .select("row.*")
    )
