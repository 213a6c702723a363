"""Copy store tables to a relational database over JDBC and read them back.

Writes go in batches through Spark's JDBC writer; reads are split into ranges
of the table's first (id) column, one task per range. The database must be
reachable from every executor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 10000, props: dict | None = None) -> None:
    df.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, table, properties=props or {})


def read_table(
    spark: SparkSession, url: str, table: str, id_bounds: tuple[int, int], partitions: int, props: dict | None = None
) -> DataFrame:
    lo, hi = id_bounds
    return spark.read.jdbc(
        url, table, column="id", lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=props or {}
    )


def roundtrip(store: dict[str, DataFrame], url: str, partitions: int = 8, props: dict | None = None) -> DataFrame:
    """Write the five tables, read each back by id ranges; rows read per table."""
    spark = next(iter(store.values())).sparkSession
    out = []
    for name, df in store.items():
        write_table(df, url, name, props=props)
        lo, hi = df.agg(F.min("id"), F.max("id")).first()
        back = read_table(spark, url, name, (lo or 0, hi or 0), partitions, props)
        out.append((name, back.count()))
    return spark.createDataFrame(out, "table string, rows bigint")
