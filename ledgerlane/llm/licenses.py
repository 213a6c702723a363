"""License scan: where documents name a license or copy its notice, by votes on diagonals.

Documents and templates become sequences of hashed word k-grams. A join finds every place of a
document whose k-gram stands somewhere in a template. A copied passage gives many such hits with the
same distance between the position in the document and that in the template: one diagonal. Hits are
counted by diagonal. Where words were added or removed, a passage goes on along a neighbouring
diagonal, so close ones are merged before the passage is judged.

A phrase counts where all its words stand in a row. A notice counts where the passage's five-word
shingles agree with the notice's to 0.75 or more.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlane.llm.license_texts import NOTICES, PHRASES
from ledgerlane.llm.words import (
    BLOCK_CHARS,
    blocks,
    code_points,
    lower_ascii,
    pieces,
    runs,
    shingle_hashes,
    span_hashes,
)

PHRASE_GRAM = 2
NOTICE_GRAM = 5
LEAST_SIMILARITY = 0.75
# Words that may be added or removed in a row before a passage counts as two.
MAX_SHIFT = 12
# k-grams in one row of the join's input.
ROW_GRAMS = 1 << 14
# Template that every document meets once, at the position after its last word.
END, END_HASH = "end of text", 1


def _hashed(text: str) -> tuple[np.ndarray, np.ndarray]:
    chars = lower_ascii(code_points(text))
    word = (chars >= 128) | ((chars - np.uint32(48)) <= 9) | ((chars - np.uint32(97)) <= 25)
    starts, ends = runs(word)
    return span_hashes(chars, starts, ends), starts


def scan_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and the hashes of its words.

    A word is a run of digits, letters and characters beyond ASCII; A-Z count as a-z.
    """
    for start, end in blocks(texts):
        if end - start == 1 and len(texts[start] or "") > BLOCK_CHARS:
            yield start, np.concatenate([_hashed(piece)[0] for piece in pieces(texts[start])])
            continue
        hashes, starts = _hashed("\n".join(t or "" for t in texts[start:end]))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t or "") + 1 for t in texts[start:end]]))
        for i in range(start, end):
            yield i, hashes[bounds[i - start] : bounds[i - start + 1]]


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; different sizes have different hashes."""
    return shingle_hashes(words, size).view(np.int64) if len(words) >= size else np.zeros(0, dtype=np.int64)


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """``hash, template, at``: the k-grams of all templates, and the one that ends every document."""
    rows = [(END_HASH, END, 0)]
    for texts, size in ((list(phrases), PHRASE_GRAM), (list(notices.values()), NOTICE_GRAM)):
        for i, words in scan_words(texts):
            if len(words) < size:
                raise ValueError(f"a template needs at least {size} words: {texts[i]!r}")
            rows += [(int(h), texts[i], at) for at, h in enumerate(grams(words, size))]
    return spark.createDataFrame(rows, "hash bigint, template string, at bigint")


def document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``ROW_GRAMS`` k-gram hashes with the position of the first."""
    for batch in batches:
        held, size = [], 0
        for i, words in scan_words(batch.column(1).to_pylist()):
            for hashes in (grams(words, PHRASE_GRAM), grams(words, NOTICE_GRAM)):
                for at in range(0, len(hashes), ROW_GRAMS):
                    held.append((i, at, hashes[at : at + ROW_GRAMS]))
            held.append((i, len(words), np.array([END_HASH])))
            size += 2 * len(words) + 1
            if size > 1 << 17:
                yield _gram_batch(batch.column(0), held)
                held, size = [], 0
        if held:
            yield _gram_batch(batch.column(0), held)


def _gram_batch(rows: pa.Array, held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    of, at, hashes = zip(*held)
    offsets = np.cumsum([0] + [len(h) for h in hashes]).astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, np.concatenate(hashes))
    return pa.RecordBatch.from_arrays([rows.take(pa.array(of)), pa.array(at, pa.int64()), lists], ["row", "from", "hashes"])


def scan_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """``key, n_words`` and ``found``: phrases and notices in every document, by their first word.

    ``found`` lists ``first`` and ``last`` (the places of the first and the last word, from 0),
    ``template`` (a phrase, or the label of a notice), ``label`` and ``similarity``. ``phrases`` maps
    phrases to labels, ``notices`` labels to their texts; all must be few enough to broadcast.
    A null or empty text has no words. Repeated rows, also with equal or null keys, are scanned
    each for itself. Other columns are left aside, whatever their names.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct(F.monotonically_increasing_id().alias("number"), F.col(key).alias("key")).alias("row"),
        F.col(text).alias("text"),
    )
    hashed = rows.mapInArrow(document_grams, f"row {rows.schema['row'].dataType.simpleString()}, from bigint, hashes array<bigint>")
    places = hashed.select("row", "from", F.posexplode("hashes").alias("offset", "hash"))
    hits = places.join(F.broadcast(template_grams(spark, phrases, notices)), "hash")
    at = F.col("from") + F.col("offset")
    diagonals = hits.groupBy("row", "template", (at - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min(at).alias("first"), F.max(at).alias("last")
    )
    known = [(text, text, label, PHRASE_GRAM) for text, label in phrases.items()]
    known += [(text, label, label, NOTICE_GRAM) for label, text in notices.items()]
    sizes = {texts[i]: len(words) for texts in [[k[0] for k in known]] for i, words in scan_words(texts)}
    known = spark.createDataFrame(
        [(*k, sizes[k[0]] - k[3] + 1) for k in known],
        "template string, name string, label string, gram int, grams bigint",
    )
    judged = diagonals.join(F.broadcast(known), "template", "left")

    whole = judged.where((F.col("gram") == PHRASE_GRAM) & (F.col("votes") == F.col("grams"))).select(
        "row", "name", "label", "gram", "first", "last", F.lit(1.0).alias("similarity")
    )
    by_place = Window.partitionBy("row", "template").orderBy("diagonal", "first")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > MAX_SHIFT
    passages = (
        judged.where(F.col("gram") == NOTICE_GRAM)
        .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("passage", F.sum("apart").over(by_place))
        .groupBy("row", "template", "passage", "name", "label", "gram", "grams")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    of_either = F.col("grams") + F.col("last") - F.col("first") + 1 - F.col("votes")
    passages = passages.withColumn("similarity", F.least(F.lit(1.0), F.col("votes") / of_either)).where(
        F.col("similarity") >= LEAST_SIMILARITY
    ).select(*whole.columns)
    ends = judged.where(F.col("template") == END).select("row", F.col("diagonal").alias("n_words"))
    place = F.struct(
        "first", (F.col("last") + F.col("gram") - 1).alias("last"), F.col("name").alias("template"), "label", "similarity"
    )
    each = ends.withColumn("place", F.lit(None)).unionByName(
        whole.unionByName(passages).select("row", F.lit(None).cast("bigint").alias("n_words"), place.alias("place"))
    )
    return each.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_list("place")).alias("found")
    ).select(F.col("row.key").alias(key), "n_words", "found")
