"""Feed tables: the manifest of received files and their records as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import schema as S


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/feed_files.parquet").select(
        *[f.name for f in S.FEED_FILES.fields]
    )


def read_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/feed_records.parquet").select(
        *[f.name for f in S.FEED_RECORDS.fields]
    )


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/raw_lines.parquet")


def read_partner_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of partners' files; their number over all files stands for the line number.

    ``file_line`` is the number within the file.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/partner_lines.parquet").select(
        "file_name", F.col("line_id").alias("line_no"), "text", F.col("line_no").alias("file_line")
    )


def read_staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the newest feed that passed validation and wait for their import."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/staged_records.parquet")
