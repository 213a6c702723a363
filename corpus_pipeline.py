"""From raw documents to the shards of a training corpus, in five stages.

Each stage takes a session, the documents that the stage before it left and the folder with
the other tables. Its result is written as Parquet and read again by the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm import decontamination, language_id, mixing, ngram_join, sharding
from ledgerlane.llm.queries import SHARDS, table
from ledgerlane.llm.words import SHINGLE_WORDS
from ledgerlane.session import materialize

#: A document is rejected if no known language has this share of its letters.
LEAST_LANGUAGE_SHARE = 0.25


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and the whole row aside, where none of its own columns can replace any."""
    return docs.select(*used, F.struct("*").alias("row"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts among them, and those mostly in no language that the corpus names.

    Repeated rows are judged alike, and other columns stay as they are.
    """
    labelled = language_id.identify_languages(carried(docs, "text"), language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return labelled.where(known).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Documents without words have no copies and stay; of rows that repeat id and text one does.
    """
    return ngram_join.one_of_each_group(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null texts hold none. Without items all stay.

    Items of fewer than five words are too common to condemn a document.
    """
    leaks = decontamination.with_leaks(carried(docs, "text"), table(spark, sf_dir, "benchmark"))
    return leaks.where(~F.exists("leaks", lambda leak: leak["words"] >= SHINGLE_WORDS)).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document comes once for each copy taken.

    A null source is a source of its own. Documents without words add nothing and may go.
    """
    return mixing.mixed_copies(mixing.mix_sources(carried(docs, "doc_id", "text", "source"))).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document goes to, as ``shard`` or, if documents have that column, ``shard_2``.

    Copies of a document share a shard, and so do those with a null id.
    """
    return sharding.with_shards(docs, [1.0] * SHARDS, name="shard_2" if "shard" in docs.columns else "shard")


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
