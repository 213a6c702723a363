"""Removal of lines that repeat across documents, by sorted ranges of line hashes.

Lines are shuffled as 128-bit hashes with their document and position, never as text. Ranges
are cut by hash and document together, so even a line that a third of all documents hold is
spread over many tasks. Each task reads its range in order, document by document from the
largest id, and settles every line whose occurrences lie wholly inside. A line that crosses the
edge of a range is settled from the sums of the ranges it touches: at most two lines a range,
which are broadcast. The answer is a compressed bitmap of kept lines for each document.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import materialize

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = re.compile("[A-Z]+")


def line_key(line: str) -> str:
    """The line without white space at its ends, with A-Z as a-z."""
    return _UPPER.sub(lambda m: m[0].lower(), line.strip(_WHITE))


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places, lines, digests = [], [], []
        for place, text in enumerate(batch["text"]):
            for i, line in enumerate((text or "").split("\n")):
                if len(line) >= LEAST_LENGTH and len(key := line_key(line)) >= LEAST_LENGTH:
                    places.append(place)
                    lines.append(i)
                    digests.append(hashlib.blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16).digest())
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        out = batch[["id", "text_key"]].iloc[places].reset_index(drop=True)
        yield out.assign(line=np.array(lines, np.int32), h1=halves[:, 0], h2=halves[:, 1])


#: What a row of a settled range says.
DROP, OPEN, EDGE = 0, 1, 2
_COLUMNS = ["h1", "h2", "id", "text_key", "line"]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where any of the columns differs from the row before."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle the lines of one range, which come sorted by hash and then from the largest id down.

    Yields the lines to DROP, the lines that are OPEN because the next range or the one before has
    a say in them, and for the EDGEs, the first and last hash of the range, the largest id and the
    number of documents (as ``line``). Of the hash being read, only the lines of its first few
    documents are held back until it is clear that it has enough.
    """
    first = last = None
    held, seen, largest, latest = pd.DataFrame(columns=_COLUMNS), 0, 0, 0
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True) if len(held) else batch
        if not len(rows):
            continue
        h1, h2, ids = (rows[c].to_numpy(np.int64) for c in ("h1", "h2", "id"))
        new_hash = _starts(h1, h2)
        new_document = new_hash | _starts(ids)
        begins = np.flatnonzero(new_hash)
        group = np.cumsum(new_hash) - 1
        rank = np.cumsum(new_document)
        rank = rank - rank[begins][group] + 1
        if (h1[0], h2[0]) == last:
            if seen:
                rank[group == 0] += seen - (ids[0] == latest)
        elif last is not None and last == first:
            yield _edge(first, seen, largest)
        if first is None:
            first = (h1[0], h2[0])
        ends = np.append(begins[1:], len(rows)) - 1
        total = rank[ends]
        is_first = (h1 == first[0]) & (h2 == first[1])
        if is_first[0] and last is None:
            largest = ids[0]
        if is_first[0] and len(begins) > 1:
            yield _edge(first, total[0], largest)
        drop = ~is_first & (total[group] >= LEAST_DOCUMENTS) & (rank > 1)
        yield rows[drop].assign(state=DROP)
        yield rows[is_first].assign(state=OPEN)
        if len(begins) > 1 or last != (h1[-1], h2[-1]):
            largest = ids[begins[-1]]
        last = (h1[-1], h2[-1])
        wait = total[-1] < LEAST_DOCUMENTS and last != first
        held = rows[group == group[-1]] if wait else rows[:0]
        seen, latest = (0, 0) if wait else (total[-1], ids[-1])
    if last is not None:
        yield held.assign(state=OPEN)
        yield _edge(last, seen or held["id"].nunique(), largest)


def _edge(digest: tuple[int, int], documents: int, largest: int) -> pd.DataFrame:
    return pd.DataFrame([(*digest, largest, 0, documents, EDGE)], columns=[*_COLUMNS, "state"])


def pack_kept(dropped: list[int]) -> bytes:
    """A compressed bitmap of the lines that stay, up to the last one that goes; all later ones stay."""
    kept = np.ones((max(dropped) // 8 + 1) * 8, dtype=bool)
    kept[dropped] = False
    return zlib.compress(np.packbits(kept).tobytes())


def kept_lines(text: str, bitmap: bytes | None) -> list[str]:
    lines = text.split("\n")
    if bitmap is None:
        return lines
    kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(kept) or kept[i]]


def _with_keys(docs: DataFrame) -> DataFrame:
    """Rows without a doc_id count as one document with the smallest id there is."""
    lowest = F.lit(-(1 << 63)).cast("long")
    keys = {"id": F.coalesce(F.col("doc_id").cast("long"), lowest), "text_key": F.xxhash64("text")}
    return docs.select(*docs.columns, *(c.alias(k) for k, c in keys.items()))


def repeated_line_bitmaps(docs: DataFrame) -> DataFrame:
    """id, text_key and ``kept``, a compressed bitmap of kept lines, of each document that loses lines."""
    spark = docs.sparkSession
    lines = materialize(
        _with_keys(docs.select("doc_id", "text"))
        .select("id", "text_key", "text")
        .mapInPandas(_hash_lines, "id long, text_key long, line int, h1 long, h2 long")
    )
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.rdd.getNumPartitions())
    order = [F.col("h1"), F.col("h2"), F.col("id").desc()]
    settled = materialize(
        lines.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order, "text_key", "line")
        .select(_COLUMNS)
        .mapInPandas(_settle, "h1 long, h2 long, id long, text_key long, line int, state int")
    )
    # At most two rows a range
    edges = settled.where(F.col("state") == EDGE).groupBy("h1", "h2").agg(F.sum("line").alias("documents"), F.max("id").alias("largest"))
    opened = (
        settled.where(F.col("state") == OPEN)
        .join(F.broadcast(edges.where(F.col("documents") >= LEAST_DOCUMENTS)), ["h1", "h2"])
        .where("id <> largest")
    )
    place = ["id", "text_key", "line"]
    dropped = settled.where(F.col("state") == DROP).select(place).unionAll(opened.select(place))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="lines").assign(kept=[pack_kept(x) for x in batch["lines"]])

    lists = dropped.groupBy("id", "text_key").agg(F.collect_set("line").alias("lines"))
    return lists.mapInPandas(pack, "id long, text_key long, kept binary")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines removed that many documents share, and ``n_lines`` and ``n_dropped``.

    A line is known by its text without white space at the ends, with A-Z as a-z. A line of at
    least ``LEAST_LENGTH`` characters found in at least ``LEAST_DOCUMENTS`` documents stays only in
    the one with the largest doc_id, as often as it stands there. Rows with equal doc_id count as
    one document, and so do all rows without one, with the smallest id. A null text is one empty
    line. n_lines counts the lines before removal. Columns with these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    places = [f"column {i}" for i in range(len(others))]  # no clash with the columns used here
    rows = _with_keys(docs).select("id", "text_key", *(F.col(c).alias(p) for c, p in zip(others, places, strict=True)), "text")
    joined = rows.join(repeated_line_bitmaps(docs).hint("shuffle_hash"), ["id", "text_key"], "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            kept = [kept_lines(t, k) for t, k in zip(texts, batch["kept"], strict=True)]
            n_lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
            batch = batch.drop(columns="kept").assign(text=["\n".join(k) for k in kept], n_lines=n_lines)
            yield batch.assign(n_dropped=n_lines - np.array([len(k) for k in kept], np.int64))

    schema = joined.select(*places, "text").schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.select(*places, "text", "kept").mapInPandas(cut, schema).toDF(*others, "text", "n_lines", "n_dropped")
