"""The wide line table: each order line with its order, product, aisle and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.orders import current_orders

NAMES = ("product_name", "aisle", "department")
ORDER_PART = ("user_id", "order_number", "order_dow", "order_hour_of_day")
SCHEMA = """source string, order_id bigint, product_id bigint, add_to_cart_order int, reordered int, user_id bigint,
    order_number int, order_dow int, order_hour_of_day int, product_name string, aisle string, department string,
    order_loaded_at timestamp"""


def unmatched_lines(tagged: DataFrame) -> DataFrame:
    """Each row of ``tagged_lines`` with empty order columns for ``with_orders`` to fill."""
    empty = {"user_id": "bigint", "order_number": "int", "order_dow": "int", "order_hour_of_day": "int", "order_loaded_at": "timestamp"}
    return tagged.withColumns({c: F.lit(None).cast(t) for c, t in empty.items()})


def with_names(lines: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each line with its product, aisle and department names; what has no match is null.

    The tables are joined one by one, so that Spark can broadcast each by its size and a
    product on very many lines needs no shuffle. Names are long: add them after other joins.
    """
    return (lines.join(products.select("product_id", "product_name", "aisle_id", "department_id"), "product_id", "left")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
            .join(departments.select("department_id", "department"), "department_id", "left").drop("aisle_id", "department_id"))


def wide_lines(tagged: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each row of ``tagged_lines`` with its names, and with empty order columns for ``with_orders`` to fill."""
    return with_names(unmatched_lines(tagged), products, aisles, departments)


def with_orders(mart: DataFrame, loads: DataFrame) -> DataFrame:
    """The wide table after new order ``loads``: their latest row replaces what a line holds of an older one.

    Loads in any order, in any number of batches, or again, give the same table. All
    other lines pass through, and none is shuffled if the loads are few enough to broadcast.
    """
    latest = current_orders(loads, columns=ORDER_PART).select(
        "order_id", F.struct(*ORDER_PART, F.col("loaded_at").alias("order_loaded_at")).alias("latest"))
    held, new = F.col("order_loaded_at"), F.col("latest.order_loaded_at")
    newer = new.isNotNull() & (held.isNull() | (new > held))
    replaced = (*ORDER_PART, "order_loaded_at")
    return mart.join(latest, "order_id", "left").select(
        *[F.when(newer, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in mart.columns])
