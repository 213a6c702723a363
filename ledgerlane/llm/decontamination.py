"""Benchmark items that stand in documents, found by SimHash windows and confirmed exactly.

A window of each item's length slides over a document. Its SimHash is a 256-bit fingerprint of
its five-word shingles, weighted by how rare they are among the items. Fingerprints within the
radius of an item's must agree with it to its share of the radius in at least one of several
blocks, so comparing blocks misses none of them. The weighted Jaccard similarity of the shingles
then decides. Windows that share no shingle with any item have similarity 0 and get no
fingerprint. Items of fewer than five words have no shingles and are found word for word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane.llm.words import SHINGLE_WORDS, distinct, mix, shingle_hashes, text_words
from ledgerlane.session import materialize

SIMILARITY = 0.75
BITS = 256
#: A weighted Jaccard similarity of 0.75 or more is a cosine of 0.85 or more, hence 45 of 256 bits
#: on average and 6 more for each standard deviation.
RADIUS = 84
#: Of unrelated fingerprints, one pair in fifty is as close in some block of this width.
BLOCK_BITS = 64
#: Characters of the items that are looked for in one pass over the documents, about; more take more passes.
CHARS_PER_PASS = 1 << 24

_U = np.uint64


def signs(shingles: np.ndarray) -> np.ndarray:
    """For each shingle a row of ``BITS`` values 1 or -1."""
    words = mix(shingles[:, None] + np.arange(1, BITS // 64 + 1, dtype=_U) * _U(0x9E3779B97F4A7C15))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


@dataclass
class Item:
    id: str
    shingles: np.ndarray  # the different ones, ascending
    size: int  # number of shingles in the text, as in a window


class Items:
    """Benchmark items in tables by length, with the weights of their shingles.

    If they are a part of a benchmark, ``total`` is the number of all its items, and ``shared``
    has the shingles that several of all items have, ascending, with the number of these.
    """

    def __init__(
        self, ids: list[str], texts: list[str | None], total: int | None = None,
        shared: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        words = dict(text_words(texts))
        found = {i: shingle_hashes(w) for i, w in words.items() if len(w) >= SHINGLE_WORDS}
        self.items = [Item(ids[i], distinct(s), len(s)) for i, s in found.items()]
        every = np.sort(np.concatenate([x.shingles for x in self.items] or [np.zeros(0, _U)]))
        starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, int)
        self.known = every[starts]
        times = np.diff(np.append(starts, len(every)))
        if shared is not None and len(shared[0]):
            at = np.minimum(np.searchsorted(shared[0], self.known), len(shared[0]) - 1)
            times = np.where(shared[0][at] == self.known, shared[1][at], times)
        self.single = 1 + np.log(max(len(ids) if total is None else total, 1))
        self.weights = self.single - np.log(np.maximum(times, 1))
        self.longest = max((x.size for x in self.items), default=0)
        by_size: dict[int, list[int]] = {}
        for k, s in enumerate(found.values()):
            by_size.setdefault(len(s), []).append(k)
        whole = [signs(s).T @ self.weigh(s) > 0 for s in found.values()]
        self.by_size = {n: (np.array(k), as_blocks(np.array([whole[i] for i in k]))) for n, k in by_size.items()}
        self.short: dict[int, list[tuple[str, np.uint64]]] = {}
        for i, w in words.items():
            if 0 < len(w) < SHINGLE_WORDS:
                self.short.setdefault(len(w), []).append((ids[i], shingle_hashes(w)[0]))

    def is_known(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(shingles), bool)
        return self.known[np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)] == shingles

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """The weight of each shingle; one that no item has weighs as much as one of a single item."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], self.single)

    def similarity(self, item: Item, window: np.ndarray) -> float:
        """Weighted Jaccard similarity. Shingles of the window that the item lacks weigh as those of a single item."""
        window = distinct(window)
        common = np.intersect1d(item.shingles, window, assume_unique=True)
        others = self.single * (len(window) - len(common))
        return float(self.weigh(common).sum() / (self.weigh(item.shingles).sum() + others))


def as_blocks(bits: np.ndarray) -> np.ndarray:
    """Fingerprints, one a row, as blocks of ``BLOCK_BITS`` bits."""
    return np.packbits(bits, axis=1).view(_U)


def within_radius(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Pairs (window, item) whose fingerprints differ by ``RADIUS`` bits at most.

    If every block differed by more than its share of the radius, the sum would exceed it; so
    only pairs that are close in some block are measured, and none is missed.
    """
    share = RADIUS // (BITS // BLOCK_BITS)
    close = np.zeros((len(windows), len(items)), bool)
    for k in range(BITS // BLOCK_BITS):
        close |= np.bitwise_count(windows[:, None, k] ^ items[None, :, k]) <= share
    window, item = np.nonzero(close)
    distance = np.bitwise_count(windows[window] ^ items[item]).sum(axis=1, dtype=int)
    return np.stack([window, item], axis=1)[distance <= RADIUS]


def _stretches(hits: np.ndarray, n: int, longest: int, most: int = 4096) -> Iterator[tuple[int, int]]:
    """Parts of a text whose windows can hold a hit, each of bounded length."""
    cuts = np.flatnonzero(np.diff(hits) > longest) + 1
    for group in np.split(hits, cuts):
        start, end = max(0, group[0] - longest + 1), min(n, group[-1] + longest)
        while True:
            yield start, min(end, start + most + longest)
            start += most
            if start + longest > end:
                break


def find_leaks(shingles: np.ndarray, items: Items) -> list[tuple[str, int, int, float]]:
    """Items in a text: id, first word, number of words and similarity of the best window."""
    hits = np.flatnonzero(items.is_known(shingles))
    best: dict[int, tuple[float, int]] = {}
    if len(hits):
        for start, end in _stretches(hits, len(shingles), items.longest):
            part = shingles[start:end]
            sums = np.zeros((len(part) + 1, BITS), np.float32)
            np.cumsum(signs(part) * items.weigh(part)[:, None].astype(np.float32), axis=0, out=sums[1:])
            found = np.append(0, np.cumsum(items.is_known(part)))
            for size, (numbers, prints) in items.by_size.items():
                # A text shorter than the item is one window.
                width = min(size, len(part))
                windows = np.flatnonzero(found[width:] > found[: len(found) - width])
                if not len(windows):
                    continue
                bits = sums[windows + width] > sums[windows]
                for row, item in within_radius(as_blocks(bits), prints):
                    at, k = int(windows[row]), int(numbers[item])
                    like = items.similarity(items.items[k], part[at : at + width])
                    if like >= SIMILARITY and (like, -at - start) > best.get(k, (0.0, 0)):
                        best[k] = (like, -at - start)
    return [(items.items[k].id, -at, items.items[k].size + SHINGLE_WORDS - 1, like) for k, (like, at) in sorted(best.items())]


def find_short_items(words: np.ndarray, items: Items) -> list[tuple[str, int, int, float]]:
    """Items of fewer than five words in a text, as :func:`find_leaks` returns them: the first place of each."""
    out = []
    for width, known in items.short.items():
        if width <= len(words):
            runs, places = np.unique(shingle_hashes(words, width), return_index=True)
            for i, whole in known:
                at = min(np.searchsorted(runs, whole), len(runs) - 1)
                if runs[at] == whole:
                    out.append((i, int(places[at]), width, 1.0))
    return out


def shared_shingles(items: DataFrame) -> DataFrame:
    """``part``, ``shingle`` and ``n`` for the shingles that n > 1 of ``items`` (part, text) have."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, words in text_words(batch["text"].tolist()):
                if len(words) >= SHINGLE_WORDS:
                    found = distinct(shingle_hashes(words)).astype(np.int64)
                    yield pd.DataFrame({"part": batch["part"].iloc[i], "shingle": found})

    parts = items.select("part", "text").mapInPandas(shingles, "part int, shingle long")
    counts = materialize(parts.groupBy("shingle", "part").agg(F.count("*").alias("n")))
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    return materialize(counts.drop("n").join(totals, "shingle"))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that stand in the text.

    Each leak has the item_id, the first word and number of words of the most similar window,
    and its similarity. The list is empty for a null text and for one without leaks. Items of
    fewer than five words are found where they stand word for word; null and empty ones never
    are. Repeated items are found each time. A column named leaks is replaced. The items are
    sent to the tasks in parts of about ``CHARS_PER_PASS`` characters; the parts do not change
    the result.
    """
    kind = benchmark.schema["item_id"].dataType
    leak = T.ArrayType(T.StructType.fromDDL("item_id string, start int, words int, similarity double"))
    out = docs.withColumn("leaks", F.array().cast(leak))
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    total, chars = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = -(-chars // CHARS_PER_PASS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1))).cast("int"))
    # A single part holds all items and counts their shingles itself.
    shared = shared_shingles(rows) if passes > 1 else None
    for k in range(passes):
        part = sorted((r.item_id or "", r.text or "", r.item_id) for r in rows.where(F.col("part") == k).collect())
        counts = None
        if shared is not None:
            found = shared.where(F.col("part") == k).select("shingle", "n").toPandas()
            hashes = found["shingle"].to_numpy(np.int64).astype(_U)
            order = np.argsort(hashes)
            counts = hashes[order], found["n"].to_numpy(np.int64)[order]
        items = spark.sparkContext.broadcast(Items([x[2] for x in part], [x[1] for x in part], total, counts))
        out = out.withColumn("leaks", F.concat("leaks", _search(items, leak)("text")))
    typed = F.transform(F.array_sort("leaks"), lambda x: x.withField("item_id", x["item_id"].cast(kind)))
    return out.withColumn("leaks", typed)


def _search(items: Broadcast, leak: T.ArrayType):
    """A function that finds the leaks of each text among ``items``."""

    @F.pandas_udf(leak)
    def search(texts: pd.Series) -> pd.Series:
        found = [
            find_leaks(shingle_hashes(words), items.value) + find_short_items(words, items.value)
            for _, words in text_words(texts.tolist())
        ]
        return pd.Series(found, dtype=object)

    return search
