"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links don't matter. In each round, every node passes the
    smallest of its neighbours to the larger ones, then links itself to the
    smallest it knows; the rounds needed grow with the logarithm of a path's
    length. Each round is written to the checkpoint folder, so a lost executor
    costs one round at most. A node with very many links is reduced before the
    shuffle.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        path = work_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def both_ways(df: DataFrame) -> DataFrame:
        return df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    # Links point from the larger node to the smaller one.
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours of each node move to the smallest node around it.
        around = both_ways(links)
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Each node keeps its smallest neighbour and links the other smaller ones to it.
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        moved = saved(
            moved.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b")).distinct()
        )
        if moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = moved
