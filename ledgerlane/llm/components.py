"""Connected components of links between ids, for links that no single machine could hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b): ``component``, the smallest id it is linked with.

    Each round points all larger neighbours of an id at the smallest one, and then all smaller
    neighbours likewise, until every id hangs directly on its smallest. The number of rounds
    grows with the logarithm of the longest chain. Links of an id with itself keep it in the
    result. The links of a busy id are aggregated, never gathered.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    ids = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    pairs = edges.where("a <> b")
    while True:
        both = pairs.unionAll(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        pairs = materialize(small.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct())
        # Done once every id has one pair, with an id that has none.
        times = pairs.select(F.col("a").alias("id"), F.lit(1).alias("n")).unionAll(pairs.select("b", F.lit(0)).distinct())
        if times.groupBy("id").agg(F.count("*").alias("n"), F.sum("n").alias("s")).where("n > 1 AND s > 0").isEmpty():
            break
    return ids.join(pairs.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
