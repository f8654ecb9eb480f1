"""What hangs together by links between pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, path: str) -> DataFrame:
    """The smallest ``root`` that each ``node`` of the edges (``a``, ``b``) hangs together with.

    In each round every node is told the smallest of its neighbours, first by those
    below it and then by those above. Smallest neighbours are found with a grouping that
    combines before the shuffle and joined back, so a node with very many links is no
    burden on one task. Each step is written below ``path``. Rounds end when nothing changes.
    """
    spark, before, k = edges.sparkSession, None, 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{k}/{name}")
        return spark.read.parquet(f"{path}/{k}/{name}")

    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        both = edges.union(edges.select("v", "u"))
        near = stored(both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m")), "near")
        above = stored(edges.join(near, "v").select("u", F.col("m").alias("v")).distinct(), "above")
        least = stored(above.groupBy("u").agg(F.min("v").alias("m")), "least")
        passed = above.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(least.toDF("u", "v").union(passed).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before, k = state, k + 1
