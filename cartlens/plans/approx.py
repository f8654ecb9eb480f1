"""Approximate jobs: distinct customers, basket-size quantiles, heavy products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import approx as A
from cartlens.operators.lines import basket_sizes
from cartlens.plans.common import all_lines
from cartlens.sources.tables import read_table


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return (A.approx_distinct(read_table(spark, base_dir, "basket_orders"), "user_id")
            .select(F.col("estimate").alias("n_users_estimate")))


def approx_basket_size_quantiles(spark: SparkSession, base_dir: str,
                                 qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    return A.approx_quantiles(basket_sizes(all_lines(spark, base_dir, ("order_id",))),
                              "basket_size", qs)


def approx_heavy_products(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all non-null product lines."""
    return (A.heavy_hitters(all_lines(spark, base_dir, ("product_id",)), "product_id",
                            min_share, candidate_share=0.9 * min_share)
            .select("product_id", F.col("n_estimate").alias("n_lines_estimate")))


def approx_distinct_products_per_department(spark: SparkSession, base_dir: str,
                                            lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products sold per department, one HLL sketch per department."""
    catalogue = read_table(spark, base_dir, "products").select("product_id", "department_id")
    lines = all_lines(spark, base_dir, ("product_id",)).join(catalogue, "product_id")
    return lines.groupBy("department_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).cast("double")
        .alias("n_products_estimate"))
