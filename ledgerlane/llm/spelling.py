"""Spelling variants: words one letter away from a much more frequent word.

The vocabulary is compared with itself through an index of bit sets: for every position and letter,
one bit for each word that has this letter there. Reading a word from left to right, a few bit
operations keep track of all words that agree with it so far without an error, or with one letter
replaced, added or missing; after an added or missing letter the positions are read shifted by one.
So 64 words take one machine operation.

Two words that differ by one letter share their first or their last three letters. The vocabulary is
therefore cut into blocks by these, and very large blocks into chunks that meet in pairs. Each pair
of words meets exactly once, and only counts and the best candidate of each word leave a block.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.words import code_points, pieces
from ledgerlane.session import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
# How much more frequent a word must be to count as the proper form of another.
RATIO = 10
# Words of a block that one task compares at once.
CHUNK = 8192
KEY_LETTERS = 3
# Words much longer than others are indexed apart, since every position costs a row of bits.
BAND = 256

# Bytes of one letter A-Z, a-z or U+00C0 to U+00FF in UTF-8, after A-Z became a-z.
_LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"
_U = np.uint64


def vocabulary(documents: DataFrame, text: str = "text", letters: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``letters`` letters that occur ``count`` times.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z. Null and empty texts
    have none. Repeated rows count each time, and other columns are left aside.
    """
    pattern = re.compile(_LETTER + b"{%d,}" % letters)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for value in batch.column(0):
                for piece in pieces(value.as_py() or ""):
                    found.update(pattern.findall(piece.encode("utf-8", "surrogatepass").lower()))
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])

    found = documents.select(text).mapInArrow(count_words, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


class BitIndex:
    """Bit sets of words by position and letter. Bit ``i`` stands for the ``i``-th word."""

    def __init__(self, words: list[str]):
        self.width = max(1, -(-len(words) // 64))
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.places, row = np.unique((at << 21) | code_points("".join(words)).astype(np.int64), return_inverse=True)
        self.bits = self.sets(row, owner, len(self.places) + 1)
        self.longest = int(lengths.max(initial=0))
        self.of_length = self.sets(lengths, np.arange(len(words)), self.longest + 2)

    def sets(self, rows: np.ndarray, members: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, self.width), dtype=_U)
        np.bitwise_or.at(out, (rows, members >> 6), _U(1) << (members & 63).astype(_U))
        return out

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at this position."""
        place = (position << 21) | letters
        row = np.minimum(np.searchsorted(self.places, place), len(self.places) - 1)
        return self.bits[np.where(self.places[row] == place, row, -1)]

    def with_length(self, n: int) -> np.ndarray:
        return self.of_length[n if n <= self.longest else -1]

    def one_error_away(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words one letter away from each query, and words with the same first letters.

        The queries must have equal lengths.
        """
        length = len(queries[0])
        letters = code_points("".join(queries)).astype(np.int64).reshape(-1, length)
        exact = np.full((len(queries), self.width), ~_U(0))
        replaced, added, missing = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        for i in range(length):
            here = self.having(i, letters[:, i])
            # The word has a letter more than the query, so the rest of the query stands one place later in it.
            added = (added | exact) & self.having(i + 1, letters[:, i])
            missing = exact | (missing & self.having(i - 1, letters[:, i]) if i else missing)
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
            if i == KEY_LETTERS - 1:
                same_start = exact
        near = (
            (replaced & self.with_length(length))
            | ((added | exact) & self.with_length(length + 1))
            | (missing & self.with_length(length - 1))
        )
        return near, same_start


def near_words(block: pd.DataFrame) -> pd.DataFrame:
    """Per word asked for: how many indexed words of its block are near, and the most frequent of them."""
    indexed = block[block["indexed"]].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    asked = block[~block["indexed"]].reset_index(drop=True)
    out = {"word": [], "n_near": [], "near": [], "near_n": []}
    if len(indexed) and len(asked):
        index = BitIndex(indexed["word"].tolist())
        codes, names = pd.factorize(pd.concat([indexed["block"], asked["block"]]))
        members = index.sets(codes[: len(indexed)], np.arange(len(indexed)), len(names))
        of_block = codes[len(indexed) :]
        by_end = asked["block"].str.startswith("end").to_numpy()
        step = max(1, (1 << 17) // index.width)
        for rows in asked.groupby(asked["word"].str.len()).indices.values():
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                near, same_start = index.one_error_away(asked["word"].iloc[part].tolist())
                near &= members[of_block[part]]
                # Words with equal starts meet in the block of that start.
                near[by_end[part]] &= ~same_start[by_end[part]]
                n_near = np.bitwise_count(near).sum(axis=1)
                hit = np.flatnonzero(n_near)
                column = (near[hit] != 0).argmax(axis=1)
                bits = near[hit, column]
                # The words are in falling order, so the lowest bit is the best one.
                first = column * 64 + np.bitwise_count((bits & (~bits + _U(1))) - _U(1))
                out["word"] += asked["word"].iloc[part[hit]].tolist()
                out["n_near"] += n_near[hit].tolist()
                out["near"] += indexed["word"].iloc[first].tolist()
                out["near_n"] += indexed["n"].iloc[first].tolist()
    return pd.DataFrame(out, dtype=object).astype({"n_near": "int64", "near_n": "int64"})


def _bands(letters: Column) -> Column:
    return F.array_distinct(F.transform(F.array(letters - 1, letters, letters + 1), lambda x: F.floor(x / BAND)))


def nearest_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near`` of every word that has a near one. ``words`` is read several times."""
    length = F.length("word")
    start = F.concat(F.lit("start"), F.substring("word", 1, KEY_LETTERS))
    end = F.concat(F.lit("end"), F.substring("word", -KEY_LETTERS, KEY_LETTERS))
    keyed = words.select("word", "n", F.explode(F.array(start, end)).alias("key"))
    sizes = materialize(
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
        .select("key", "size", F.ceil(F.col("size") / CHUNK).alias("chunks"))
    )
    rows = sizes.agg(F.sum(F.col("size") * F.col("chunks"))).first()[0] or 0
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    own = F.pmod(F.xxhash64("word"), F.col("chunks"))
    chunked = keyed.join(sizes, "key").select("word", "n", "key", own.alias("own"), others)
    indexed = chunked.select(
        "word", "n", F.lit(True).alias("indexed"),
        F.concat_ws(" ", "key", F.floor(length / BAND), "own", "other").alias("block"),
    )
    asked = chunked.withColumn("band", F.explode(_bands(length))).select(
        "word", "n", F.lit(False).alias("indexed"), F.concat_ws(" ", "key", "band", "other", "own").alias("block")
    )
    groups = F.pmod(F.xxhash64("block"), F.lit(1 + rows // CHUNK)).alias("task")
    found = indexed.unionByName(asked).select("*", groups).groupBy("task").applyInPandas(
        lambda block: near_words(block), "word string, n_near bigint, near string, near_n bigint"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.near").alias("near")
    )


def spelling_forms(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """The proper form of every word: a near word that is at least ``ratio`` times as frequent.

    ``words`` has distinct ``word`` of at least six letters and ``n``. Near words differ by exactly one
    letter replaced, added or missing. Of several, the most frequent is the form, and among equals the
    first in code-point order. Returns ``word, form, root, n, n_near, form_n``; ``root`` follows the
    forms to the last. A word without a form is its own root. An empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = materialize(words.select("word", "n"))
    near = materialize(nearest_words(words))
    is_form = F.col("near_n") >= F.col("n") * F.lit(ratio)
    judged = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    roots = materialize(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps; every join doubles them.
    depth = math.log(words.agg(F.max("n")).first()[0] or 1, ratio)
    steps = 1
    while steps < depth:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
