"""Per-product and per-catalogue-group measures: best sellers, reorder rates and shares.

Line counts are aggregated per product first (partial aggregation absorbs the hot
product that sits on about a tenth of all lines), and only the per-product result
meets the catalogue, in joins that Spark broadcasts by the catalogue's size.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import name_key, ratio
from cartlens.session import partitions_for


def product_frequency(lines: DataFrame) -> DataFrame:
    """``product_id, n_lines``; NULL ids form one group, unknown ids are kept."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most lines; ties go to the lower id.

    Plans as a partial/final aggregate followed by ``TakeOrderedAndProject``, so
    only ``k`` rows per partition reach the final step.
    """
    return (product_frequency(lines.where(F.col("product_id").isNotNull()))
            .orderBy(F.desc("n_lines"), F.asc("product_id")).limit(k))


def product_labels(top: DataFrame) -> DataFrame:
    """Adds ``label``: the product id as decimal text, for chart axes."""
    return top.withColumn("label", F.col("product_id").cast("string"))


def product_reorder_rate(lines: DataFrame) -> DataFrame:
    """Per non-null product: lines, repeat purchases, lines with a known flag, and their ratio."""
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reordered") == 1).alias("n_reordered"),
        F.count("reordered").alias("n_known"))
        .withColumn("reorder_rate", ratio("n_reordered", "n_known")))


def top_products_per_department(lines: DataFrame, products: DataFrame, k: int = 10,
                                salts: int = 32) -> DataFrame:
    """``department_id, rank, product_id, n_lines``: the ``k`` best sellers of each department.

    Ranking runs in two stages so that no department, however many products it
    holds, is ranked in one task: first within (department, product hash bucket),
    keeping ``k`` per bucket, then within the department over at most
    ``salts * k`` survivors. The overall top ``k`` always survives the first stage.
    """
    counts = product_frequency(lines.where(F.col("product_id").isNotNull()))
    catalogue = (products.where(F.col("department_id").isNotNull())
                          .select("product_id", "department_id"))
    order = [F.desc("n_lines"), F.asc("product_id")]
    bucketed = (counts.join(catalogue, "product_id")
                .withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(salts))))
    survivors = (bucketed.withColumn("_r", F.row_number().over(
        Window.partitionBy("department_id", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k).drop("_r", "_bucket"))
    ranked = survivors.withColumn("rank", F.row_number().over(
        Window.partitionBy("department_id").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("department_id", F.col("rank").cast("int").alias("rank"), "product_id", "n_lines"))


def _share_of_lines(lines: DataFrame, products: DataFrame, names: DataFrame, key: str,
                    name: str) -> DataFrame:
    counts = product_frequency(lines)
    catalogue = products.select("product_id", key)
    per_key = (counts.join(catalogue, "product_id", "left")
               .groupBy(key).agg(F.sum("n_lines").alias("n_lines")))
    total = F.sum("n_lines").over(Window.partitionBy())
    # per_key has one row per catalogue group (plus NULL), so the global window is small.
    return (per_key.join(names.select(key, name), key, "left")
            .select(key, name, "n_lines", ratio(F.col("n_lines"), total).alias("share")))


def department_share_of_lines(lines: DataFrame, products: DataFrame,
                              departments: DataFrame) -> DataFrame:
    """``department_id, department, n_lines, share`` over all lines; unmatched lines form NULL."""
    return _share_of_lines(lines, products, departments, "department_id", "department")


def aisle_share_of_lines(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """``aisle_id, aisle, n_lines, share`` over all lines; unmatched lines form NULL."""
    return _share_of_lines(lines, products, aisles, "aisle_id", "aisle")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names shared by several product ids once case, spacing and Unicode form are ignored."""
    keyed = (products.where(F.col("product_name").isNotNull())
             .select("product_id", name_key("product_name").alias("name_key")))
    return (keyed.groupBy("name_key").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"))
        .where(F.col("n_products") >= 2))


def product_reorder_gap(lines: DataFrame, current: DataFrame) -> DataFrame:
    """``product_id, n_reorders, avg_days``: how long customers waited before the orders
    in which they bought a product again.

    ``n_reorders`` counts reordered lines. ``avg_days`` is the mean of the orders'
    non-null ``days_since_prior_order`` (NULL when none is known), in which an order
    counts once, however often its line was delivered. Lines are first counted per
    (order, product), so the join with the orders carries one row per pair.
    """
    per_pair = (lines.where(F.col("product_id").isNotNull() & (F.col("reordered") == 1))
                .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.join(current.select("order_id", "days_since_prior_order"), "order_id")
            .groupBy("product_id").agg(F.sum("_n").cast("bigint").alias("n_reorders"),
                                       F.avg("days_since_prior_order").alias("avg_days")))


def sales_cube(lines: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """``n_lines, n_orders, n_users`` by department, aisle and weekday, with all subtotals and the grand total.

    ``by_department``, ``by_aisle`` and ``by_dow`` tell which of the three a row is for;
    the others are null there. A row of an order counts for a subtotal if it is the first
    one there of its order, or of its customer. So distinct orders and customers become
    sums, and only one row for each combination is left before the subtotals are made.
    """
    cells = {"by_department": "department_id", "by_aisle": "aisle_id", "by_dow": "order_dow"}

    def first(of: list[str], choice: tuple[str, ...], then: tuple[str, ...]) -> Column:
        return (F.row_number().over(Window.partitionBy(*of, *choice).orderBy(*then)) == 1).cast("byte")

    parts = partitions_for(lines.sparkSession, lines.count(), 500_000)
    held = (lines.select("order_id", "product_id").join(products.select("product_id", "department_id", "aisle_id"), "product_id", "left")
            .groupBy("order_id", "department_id", "aisle_id").agg(F.count(F.lit(1)).alias("n")).repartition(parts, "order_id")
            .join(current.select("order_id", "user_id", "order_dow"), "order_id"))
    d, a, w = cells.values()
    # Choices that follow each other share a sort. An order has one weekday.
    for choice, then in (((), (d, a)), ((d,), (a,)), ((a,), (d,))):
        held = held.withColumn("_".join(("orders", *choice)), first(["order_id"], choice, then))
    # Orders without a customer are spread, as they may be many.
    held = held.withColumn("lone", F.when(F.col("user_id").isNull(), F.col("order_id"))).repartition(parts, "user_id", "lone")
    for choice, then in (((), (d, a, w, "order_id")), ((d,), (a, w, "order_id")), ((d, a), (w, "order_id")), ((d, a, w), ("order_id",)),
                         ((a,), (w, "order_id")), ((a, w), ("order_id",)), ((w,), (d, "order_id")), ((d, w), ("order_id",))):
        held = held.withColumn("_".join(("users", *choice)), first(["user_id", "lone"], choice, then))
    firsts = [c for c in held.columns if c.startswith(("orders", "users"))]
    known = F.col("user_id").isNotNull()
    summed = held.groupBy(d, a, w).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias(f"orders_{d}_{a}"),
        *[F.sum(F.when(known, F.col(c)).otherwise(0) if c.startswith("users") else F.col(c)).alias(c) for c in firsts])

    def chosen(what: str, by: tuple[str, ...]) -> Column:
        """The sum of the first rows that belong to the subtotal of each row."""
        options = [[c for k, c in enumerate(by) if bits >> k & 1] for bits in range(2 ** len(by))]
        flags = {c: F.grouping(c) == 0 for c in by}
        return F.coalesce(*[F.when(reduce(and_, [flags[c] == F.lit(c in o) for c in by]), F.sum("_".join((what, *o)))) for o in options])

    return summed.cube(d, a, w).agg(
        *[(F.grouping(c) == 0).alias(name) for name, c in cells.items()],
        F.sum("n").alias("n_lines"), chosen("orders", (d, a)).alias("n_orders"), chosen("users", (d, a, w)).alias("n_users")
    ).select(*cells, *cells.values(), "n_lines", "n_orders", "n_users")
