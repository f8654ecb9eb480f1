"""Order lines: unions, basket sizes and line-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import clean_eval_set


def union_lines(prior: DataFrame, train: DataFrame,
                columns: tuple[str, ...] = ("order_id", "product_id")) -> DataFrame:
    """All rows of both line tables, matched by column name; repeats stay."""
    return prior.select(*columns).unionByName(train.select(*columns))


def tagged_lines(prior: DataFrame, train: DataFrame,
                 columns: tuple[str, ...] = ("order_id", "product_id",
                                             "add_to_cart_order", "reordered")) -> DataFrame:
    """Both line tables with a ``source`` column naming the table each row came from."""
    return (prior.select(*columns, F.lit("prior").alias("source"))
            .unionByName(train.select(*columns, F.lit("train").alias("source"))))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """``order_id, basket_size``: lines per order, repeated rows and products counted."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """``basket_size, n_orders``: how many orders have each basket size."""
    return (basket_sizes(lines).groupBy("basket_size")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def small_baskets(lines: DataFrame, bound: int = 30) -> DataFrame:
    """Orders whose basket size is strictly below ``bound``."""
    return basket_sizes(lines).where(F.col("basket_size") < bound)


def order_lookup(lines: DataFrame, order_id: int | str) -> DataFrame:
    """All lines of one order; the id may be given as an integer or its decimal string."""
    return lines.where(F.col("order_id") == F.lit(str(order_id).strip()).cast("bigint"))


def line_quality_report(tagged: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of each kind of dirty line per ``source`` table.

    Lines are counted per whole row (exact repeats) and then per (order, product)
    (repeated products), both with map-side combining and keyed by more than the
    order, so even an order holding a large share of all lines is spread over many
    tasks. Only one row per (order, product) meets the order keys, in a join whose
    skewed partitions adaptive execution splits; catalogue membership is a
    join that Spark broadcasts by the catalogue's size.
    """
    cols = ["source", "order_id", "product_id", "add_to_cart_order", "reordered"]
    order_keys = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_keys = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    rows = tagged.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = (rows.groupBy("source", "order_id", "product_id")
             .agg(F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_variants")))
    flagged = (pairs.join(order_keys, "order_id", "left")
               .join(product_keys, "product_id", "left"))
    has_product = F.col("product_id").isNotNull()
    return flagged.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(~has_product, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_product"),
        F.coalesce(F.sum(F.when(has_product & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_unknown_product"),
        F.coalesce(F.sum(F.when(F.col("_has_order").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphan"),
        (F.sum("_n") - F.sum("_variants")).cast("bigint").alias("n_exact_repeats"),
        F.coalesce(F.sum(F.when(has_product, F.col("_variants") - 1)), F.lit(0)).cast("bigint")
        .alias("n_repeated_product"))


def classify_lines_by_set(tagged: DataFrame, current: DataFrame) -> DataFrame:
    """Each line with ``status``: 'match', 'mismatch' or 'orphan' against its order's set.

    ``current`` holds one row per order (see ``current_orders``).
    """
    sets = current.select("order_id", clean_eval_set("eval_set").alias("_set"))
    return (tagged.join(sets, "order_id", "left")
            .withColumn("status",
                        F.when(F.col("_set").isNull(), F.lit("orphan"))
                        .when(F.col("_set") == F.col("source"), F.lit("match"))
                        .otherwise(F.lit("mismatch"))))


def split_lines_by_eval_set(tagged: DataFrame, current: DataFrame) -> DataFrame:
    """``source, status, n_lines`` for the classification above; empty groups are absent."""
    return (classify_lines_by_set(tagged, current).groupBy("source", "status")
            .agg(F.count(F.lit(1)).alias("n_lines")))
