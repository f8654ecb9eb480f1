"""Per-customer measures: orders, items, basket sizes and reorder gaps.

Lines carry no customer id, so every per-customer measure goes through the
current orders. Lines are first reduced to one row per order (its basket size),
which shrinks the join input by the mean basket size; both sides are then
hash-partitioned on ``order_id`` by their aggregations and join without a further
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import ratio
from cartlens.operators.lines import basket_sizes


def distinct_users(orders: DataFrame) -> DataFrame:
    """Distinct ``user_id`` values; NULL is one row when present."""
    return orders.select("user_id").distinct()


def distinct_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: distinct users among orders (NULL counted once) and distinct ordered ids in lines."""
    users = orders.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    with_lines = (lines.select("order_id").distinct()
                  .agg(F.count(F.lit(1)).alias("n_orders_with_lines")))
    return side_by_side(users, with_lines)


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a join.

    Each input is padded with NULL columns for the others, the rows are unioned and
    a final ``max`` keeps each input's values.
    """
    names = [c for df in single_rows for c in df.columns]
    types = {f.name: f.dataType for df in single_rows for f in df.schema.fields}
    padded = [df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in names]) for df in single_rows]
    union = padded[0]
    for df in padded[1:]:
        union = union.unionByName(df)
    return union.agg(*[F.max(c).alias(c) for c in names])


def orders_per_user(current: DataFrame) -> DataFrame:
    """``user_id, n_orders`` over current orders, orders without lines included."""
    return current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders"))


def orders_with_size(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders that have lines, with ``basket_size`` appended."""
    return current.join(basket_sizes(lines), "order_id", "inner")


def avg_basket_size(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_id, avg_basket_size`` over each customer's orders that have lines."""
    return (current.select("order_id", "user_id").join(basket_sizes(lines), "order_id")
            .groupBy("user_id").agg(F.avg("basket_size").alias("avg_basket_size")))


def avg_reorder_interval(current: DataFrame) -> DataFrame:
    """``user_id, avg_days``: mean non-null ``days_since_prior_order``; NULL if none."""
    return current.groupBy("user_id").agg(F.avg("days_since_prior_order").alias("avg_days"))


def items_per_user(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_id, n_items``: lines per customer; orphan lines drop out."""
    return (current.select("order_id", "user_id").join(basket_sizes(lines), "order_id")
            .groupBy("user_id").agg(F.sum("basket_size").alias("n_items")))


def user_order_profile(current: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer: orders, orders with lines, items, mean basket size and gap."""
    sized = current.select("order_id", "user_id", "days_since_prior_order").join(
        basket_sizes(lines), "order_id", "left")
    return (sized.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("basket_size").alias("n_orders_with_lines"),
        F.coalesce(F.sum("basket_size"), F.lit(0)).cast("bigint").alias("n_items"),
        F.avg("days_since_prior_order").alias("avg_days"))
        .select("user_id", "n_orders", "n_orders_with_lines", "n_items",
                ratio("n_items", "n_orders_with_lines").alias("avg_basket_size"), "avg_days"))


def user_activity(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_id, n_orders, n_items`` for customers with at least one line."""
    sized = current.select("order_id", "user_id").join(basket_sizes(lines), "order_id", "left")
    return (sized.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("basket_size").cast("bigint").alias("n_items"))
            .where(F.col("n_items").isNotNull()))


def user_products(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line that has a current order, with that order's ``user_id``."""
    return (lines.select("order_id", "product_id")
            .join(current.select("order_id", "user_id"), "order_id"))


def lines_with_orders(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Each line that has a current order, with all of the order's columns."""
    return lines.join(current, "order_id")


def basket_size_by_dow(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_dow, n_orders, avg_basket_size`` over current orders that have lines."""
    return (current.select("order_id", "order_dow").join(basket_sizes(lines), "order_id")
            .groupBy("order_dow").agg(F.count(F.lit(1)).alias("n_orders"),
                                      F.avg("basket_size").alias("avg_basket_size")))
