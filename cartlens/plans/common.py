"""Shared inputs of the jobs: lines of both tables and current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.lines import tagged_lines, union_lines
from cartlens.operators.orders import current_orders
from cartlens.sources.tables import read_lines, read_table

# SQL building blocks of the reference queries (DuckDB dialect): current orders are
# the latest load of each order, lines are both line tables together.
CURRENT_ORDERS_CTE = """cur AS (
  SELECT * FROM basket_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)"""
ALL_LINES_CTE = """lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
)"""


def all_lines(spark: SparkSession, base_dir: str,
              columns: tuple[str, ...] = ("order_id", "product_id")) -> DataFrame:
    prior, train = read_lines(spark, base_dir)
    return union_lines(prior, train, columns)


def all_tagged_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prior, train = read_lines(spark, base_dir)
    return tagged_lines(prior, train)


def orders_now(spark: SparkSession, base_dir: str, *columns: str, clean_set: bool = False) -> DataFrame:
    """Current orders with ``order_id``, ``loaded_at`` and the named columns (all when none)."""
    return current_orders(read_table(spark, base_dir, "basket_orders"), clean_set=clean_set,
                          columns=columns or None)
