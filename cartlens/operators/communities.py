"""Groups of products that are bought together more than with the rest of the range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_communities(pairs: DataFrame, path: str, rounds: int = 10) -> DataFrame:
    """``product_id, community_id, n_products, inside_share, expected_share`` from ``product_pair_counts``.

    A pair counts by its baskets beyond those that two independent products would share,
    so a product that is in most baskets ties nothing together. Every product starts
    alone. In each round it moves to the group to which it has the strongest ties, less
    what a group of such strong ties would have with any product. Half of the products may move at a time, so that two don't swap places for
    ever. It ends after two rounds without a move, or after ``rounds``. A group's id is its
    smallest product. ``inside_share`` is the part of a product's ties that are
    with its own group, and ``expected_share`` what chance would give. Products without
    ties to their own group are left out.

    After the pairs are counted, tables have at most a row for each pair of products,
    however many orders there are. Each round is written below ``path`` and read back.
    """
    spark, beyond = pairs.sparkSession, F.round(F.col("n_baskets") * (1 - 1 / F.col("lift"))).cast("long")
    (pairs.withColumn("n_baskets", beyond).where("n_baskets > 0").select(F.explode(F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "n_baskets"),
                                    F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "n_baskets"))).alias("link"))
     .select("link.*").write.parquet(f"{path}/links"))
    links = spark.read.parquet(f"{path}/links")
    (links.groupBy("product_id").agg(F.sum("n_baskets").alias("strength")).withColumn("community_id", F.col("product_id"))
     .withColumn("moved", F.lit(False)).write.parquet(f"{path}/groups-0"))
    groups = spark.read.parquet(f"{path}/groups-0")
    total, still = groups.agg(F.sum("strength")).first()[0] or 1, 0

    def ties(groups: DataFrame) -> DataFrame:
        """Ties of each product to each group that it has any with, and to its own."""
        members = groups.select(F.col("product_id").alias("other"), F.col("community_id").alias("target"))
        own = groups.select("product_id", F.col("community_id").alias("target"), F.lit(0).alias("n_baskets"))
        shared = links.join(members, "other").select("product_id", "target", "n_baskets").unionByName(own)
        sizes = groups.groupBy(F.col("community_id").alias("target")).agg(F.sum("strength").alias("size"))
        return (shared.groupBy("product_id", "target").agg(F.sum("n_baskets").alias("shared")).join(sizes, "target")
                .join(groups, "product_id").withColumn("here", F.col("target") == F.col("community_id"))
                .withColumn("chance", (F.col("size") - F.when(F.col("here"), F.col("strength")).otherwise(0)) / F.lit(float(total))))

    for k in range(1, rounds + 1):
        gain = F.col("shared") - F.col("strength") * F.col("chance")
        turn = F.pmod(F.xxhash64("product_id"), F.lit(2)) == k % 2
        best = (ties(groups).groupBy("product_id").agg(F.first("strength").alias("strength"), F.first("community_id").alias("community_id"),
                                                       F.max(F.struct(gain.alias("gain"), "here", "target")).alias("best")))
        moved = turn & ~F.col("best.here")
        (best.select("product_id", "strength", F.when(moved, F.col("best.target")).otherwise(F.col("community_id")).alias("community_id"),
                     moved.alias("moved")).write.parquet(f"{path}/groups-{k}"))
        groups = spark.read.parquet(f"{path}/groups-{k}")
        still = 0 if groups.where("moved").limit(1).count() else still + 1
        if still == 2:
            break
    ties(groups).where("here and shared > 0").write.parquet(f"{path}/inside")
    inside = spark.read.parquet(f"{path}/inside")
    names = inside.groupBy("community_id").agg(F.min("product_id").alias("name"), F.count(F.lit(1)).alias("n_products"))
    return (inside.join(names, "community_id")
            .select("product_id", F.col("name").alias("community_id"), "n_products", (F.col("shared") / F.col("strength")).alias("inside_share"),
                    F.col("chance").alias("expected_share")))
