"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    quality,
    sharding,
    toxicity,
)
from ledgerlane.llm.sampling import bounded_sample, held_out

SHARDS = 16
GOOD_QUALITY = 0.3
TOXIC = 0.5
# Phrases whose places are counted; the scan finds others and whole notices besides.
COUNTED_LICENSES = ("mit license", "apache license", "general public license")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = table(spark, folder, "pages")
    text = html_text.extract_text(pages, html_text.train(pages))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, by its id alone, and its shard if there were one more."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them, and a digest of what stays."""
    kept = line_dedup.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and what its source should give."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from those that are not held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.train(docs.where("NOT held_out"))
    labelled = language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model)
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "spans")


def labelled_documents(spark: SparkSession, folder: str, label: str, per_label: int) -> tuple[DataFrame, DataFrame]:
    """All documents with ``held_out``, and about ``per_label`` of each label to learn from, with ``label``.

    The sample is drawn among the labels, so it is small enough to broadcast and no text is shuffled.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    labels = table(spark, folder, "labels").select("doc_id", F.col(label).cast("int").alias("label"))
    known = labels.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
    return docs, docs.join(F.broadcast(bounded_sample(known, "label", per_label, seed=1, on=["doc_id"])), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs, labelled = labelled_documents(spark, folder, "quality", quality.PER_LABEL)
    model = quality.train(labelled, metadata=["n_chars"])
    scored = quality.score_quality(docs, model, metadata=["n_chars"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    docs, labelled = labelled_documents(spark, folder, "toxic", toxicity.PER_LABEL)
    scored = toxicity.score_toxicity(docs, toxicity.train(labelled))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that stands in a document, and where."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.with_leaks(docs, table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    groups = ngram_join.similar_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or copies, and where the best-known names stand."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    counted = F.filter("found", lambda x: x["template"].isin(*COUNTED_LICENSES))
    places = F.transform(counted, lambda x: x["first"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(counted).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["similarity"])), F.lit(0.0)).alias("score"),
    )
