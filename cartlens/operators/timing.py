"""When people shop: weekday and hour demand, dayparts and department segments.

A *segment* is the set of lines of one department or of products whose name
matches a pattern, each with the day and hour of its current order. Most segment
results only need counts per (day, hour), so ``segment_grid`` reduces the lines
to one row per order before joining the orders, and then to at most 7 x 24 cells
(plus stray values); every daypart measure is computed from that grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import WEEKEND_DAYS, composed, is_evening, is_morning, ratio


def orders_by_dow(current: DataFrame) -> DataFrame:
    """``order_dow, n_orders``, busiest day first (NULL and stray values are own groups)."""
    return (current.groupBy("order_dow").agg(F.count(F.lit(1)).alias("n_orders"))
            .orderBy(F.desc("n_orders"), F.asc_nulls_last("order_dow")))


def orders_by_hour(current: DataFrame) -> DataFrame:
    """``order_hour_of_day, n_orders``, busiest hour first."""
    return (current.groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("n_orders"))
            .orderBy(F.desc("n_orders"), F.asc_nulls_last("order_hour_of_day")))


def dow_hour_heatmap(current: DataFrame) -> DataFrame:
    """``order_dow, order_hour_of_day, n_orders`` for every pair present."""
    return (current.groupBy("order_dow", "order_hour_of_day")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def reorder_interval_counts(current: DataFrame) -> DataFrame:
    """``days_since_prior_order, n_orders``; NULL (first orders) and stray values kept."""
    return (current.groupBy("days_since_prior_order")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def department_products(products: DataFrame, departments: DataFrame,
                        department: str) -> DataFrame:
    """Product ids whose department has the given name (exact match)."""
    chosen = departments.where(F.col("department") == F.lit(department)).select("department_id")
    return (products.join(chosen, "department_id", "left_semi")
            .select("product_id").distinct())


def pattern_products(products: DataFrame, pattern: str) -> DataFrame:
    """Product ids (with their stored name) whose name matches a case-sensitive SQL LIKE pattern."""
    return (products.where(F.col("product_name").like(pattern))
            .select("product_id", "product_name"))


def segment_lines(lines: DataFrame, chosen_products: DataFrame, current: DataFrame,
                  extra: Sequence[str] = ()) -> DataFrame:
    """The segment's lines, one row per line, with the day and hour of the current order."""
    chosen = chosen_products.select("product_id", *extra)
    return (lines.select("order_id", "product_id").join(chosen, "product_id")
            .join(current.select("order_id", "order_dow", "order_hour_of_day"), "order_id"))


def segment_grid(lines: DataFrame, chosen_products: DataFrame, current: DataFrame,
                 group: Sequence[str] = ()) -> DataFrame:
    """Segment line counts per (``group``..., ``order_dow``, ``order_hour_of_day``).

    ``chosen_products`` holds ``product_id`` and the ``group`` columns. Lines are
    counted per order (and group) before the join with the orders, so the shuffle
    join sees one row per order instead of one per line.
    """
    group = list(group)
    chosen = chosen_products.select("product_id", *group)
    per_order = (lines.select("order_id", "product_id").join(chosen, "product_id")
                 .groupBy("order_id", *group).agg(F.count(F.lit(1)).alias("_n")))
    return (per_order.join(current.select("order_id", "order_dow", "order_hour_of_day"), "order_id")
            .groupBy(*group, "order_dow", "order_hour_of_day")
            .agg(F.sum("_n").alias("n_lines")))


def daypart_counts(grid: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``n_lines, n_morning, n_evening`` (per ``group``) from a segment grid."""
    hour = F.col("order_hour_of_day")
    return grid.groupBy(*group).agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(is_morning(hour), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_morning"),
        F.coalesce(F.sum(F.when(is_evening(hour), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_evening"))


def with_daypart_shares(counts: DataFrame) -> DataFrame:
    """Adds ``morning_share`` and ``evening_share`` over all segment lines (NULL when none)."""
    return (counts.withColumn("morning_share", ratio("n_morning", "n_lines"))
            .withColumn("evening_share", ratio("n_evening", "n_lines")))


def daypart_share(grid: DataFrame) -> DataFrame:
    """One row: lines, morning and evening lines and their shares of all segment lines."""
    return with_daypart_shares(daypart_counts(grid))


def dow_daypart_counts(grid: DataFrame, days: Sequence[int] = WEEKEND_DAYS,
                       group: Sequence[str] = ()) -> DataFrame:
    """``order_dow, n_morning, n_evening`` for each listed day, zero rows included.

    The listed days are a parameter-sized literal table; with ``group`` the counts
    are kept per group and only days with lines appear.
    """
    hour = F.col("order_hour_of_day")
    counts = (grid.where(F.col("order_dow").isin(list(days)))
              .groupBy(*group, "order_dow").agg(
                  F.coalesce(F.sum(F.when(is_morning(hour), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_morning"),
                  F.coalesce(F.sum(F.when(is_evening(hour), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_evening")))
    if group:
        return counts
    listed = grid.sparkSession.createDataFrame([(int(d),) for d in days], "order_dow int")
    return (F.broadcast(listed).join(counts, "order_dow", "left")
            .select("order_dow",
                    F.coalesce("n_morning", F.lit(0)).cast("bigint").alias("n_morning"),
                    F.coalesce("n_evening", F.lit(0)).cast("bigint").alias("n_evening")))


def weekend_daypart_share(cells: DataFrame) -> DataFrame:
    """Morning and evening shares of the weekend daypart cells; they sum to 1.

    ``cells`` is the output of ``dow_daypart_counts``.
    """
    total = F.sum("n_morning") + F.sum("n_evening")
    return cells.agg(ratio(F.sum("n_morning"), total).alias("morning_share"),
                     ratio(F.sum("n_evening"), total).alias("evening_share"))


def daypart_study(grid: DataFrame, days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """Daypart counts and shares of a segment plus its weekend morning/evening split,
    in one aggregation over the segment grid."""
    hour, n = F.col("order_hour_of_day"), F.col("n_lines")
    weekend = F.col("order_dow").isin(list(days))
    wm = F.sum(F.when(weekend & is_morning(hour), n))
    we = F.sum(F.when(weekend & is_evening(hour), n))
    counts = grid.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(is_morning(hour), n)), F.lit(0)).cast("bigint").alias("n_morning"),
        F.coalesce(F.sum(F.when(is_evening(hour), n)), F.lit(0)).cast("bigint").alias("n_evening"),
        ratio(F.coalesce(wm, F.lit(0)), F.coalesce(wm, F.lit(0)) + F.coalesce(we, F.lit(0))).alias("weekend_morning_share"),
        ratio(F.coalesce(we, F.lit(0)), F.coalesce(wm, F.lit(0)) + F.coalesce(we, F.lit(0))).alias("weekend_evening_share"))
    return with_daypart_shares(counts).select(
        "n_lines", "n_morning", "n_evening", "morning_share", "evening_share",
        "weekend_morning_share", "weekend_evening_share")


def volume_by(grid: DataFrame, column: str) -> DataFrame:
    """Segment lines per ``order_dow`` or ``order_hour_of_day``, key descending."""
    return (grid.groupBy(column).agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
            .orderBy(F.desc_nulls_last(column)))


def hourly_features(grid: DataFrame) -> DataFrame:
    """Per non-null hour: segment lines and ``features = [hour, n_lines]`` as doubles."""
    per_hour = (grid.where(F.col("order_hour_of_day").isNotNull())
                .groupBy("order_hour_of_day").agg(F.sum("n_lines").cast("bigint").alias("n_lines")))
    return per_hour.withColumn("features", F.array(F.col("order_hour_of_day").cast("double"),
                                                   F.col("n_lines").cast("double")))


def department_daypart_all(grid_by_department: DataFrame, departments: DataFrame) -> DataFrame:
    """Daypart counts and shares for every department, zero for departments without lines."""
    counts = daypart_counts(grid_by_department, ["department_id"])
    filled = (departments.select("department_id", "department").join(counts, "department_id", "left")
              .select("department_id", "department",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_lines", "n_morning", "n_evening")]))
    return with_daypart_shares(filled)


def name_word_dayparts(lines: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """``word, n_products, n_lines, n_morning, n_evening`` for each word in product names.

    Words are runs of letters and digits in lower case, with composed accents and ``ss``
    for ``ß``. One counts once per name. Lines are summed by product before they meet the words.
    """
    name = F.replace(F.lower(composed("product_name")), F.lit("ß"), F.lit("ss"))
    words = products.select("product_id", name.alias("_name")).select(
        "product_id", F.explode(F.array_distinct(F.regexp_extract_all("_name", F.lit(r"[\p{L}\p{N}]+"), 0))).alias("word"))
    hours = current.select("order_id", is_morning().cast("int").alias("_morning"), is_evening().cast("int").alias("_evening"))
    bought = (lines.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")).join(hours, "order_id")
              .groupBy("product_id").agg(F.sum("n").alias("n_lines"), F.sum(F.col("n") * F.col("_morning")).alias("n_morning"),
                                         F.sum(F.col("n") * F.col("_evening")).alias("n_evening")))
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_morning", "n_evening")]
    return words.join(bought, "product_id", "left").groupBy("word").agg(F.count(F.lit(1)).alias("n_products"), *total)
