"""What customers bought before: reorder flags, product histories, purchase cycles and substitutes.

``current`` is always one row per order (see ``operators.orders.current_orders``). Windows
run over one customer's orders, or one customer's purchases of one product or aisle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import partitions_for


def expected_reorders(tagged: DataFrame, current: DataFrame) -> DataFrame:
    """Each line with ``expected``: 1 if an earlier order of its customer holds the product, else 0.

    It is NULL where the product, the order or the customer is unknown. Earlier means a
    lower ``order_number``, so a product repeated within one order is no reorder. Lines
    are joined to their orders once; the window spans one customer's lines of one product.
    """
    placed = tagged.join(current.select("order_id", "user_id", "order_number"), "order_id", "left")
    known = F.col("product_id").isNotNull() & F.col("user_id").isNotNull()
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    return placed.select(*tagged.columns, F.when(known, (first < F.col("order_number")).cast("int")).alias("expected"))


def customer_product_history(lines: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id, product_id, n_orders, first_order_number, last_order_number, n_orders_since``.

    ``n_orders_since`` counts the customer's orders after the last one with the product,
    those without lines included.
    """
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("order_number"))
    orders = (current.where(F.col("user_id").isNotNull())
              .select("order_id", "user_id", "order_number", (F.rank().over(newest_first) - 1).alias("_later")))
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    return bought.join(orders, "order_id").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
        F.min("_later").cast("bigint").alias("n_orders_since"))


def product_purchase_cycle(lines: DataFrame, current: DataFrame) -> DataFrame:
    """``product_id, n_intervals, avg_days, median_days`` between a customer's purchases of a product.

    The days between two purchases are the gaps of all orders after the first, up to the
    second. They are running totals over the customer's orders, so an interval is one
    subtraction; one with a missing or impossible gap (outside 0 to 30) is left out.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("days_since_prior_order")
    usable = F.coalesce(gap.between(0, 30), F.lit(False))
    orders = current.where(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", F.count(F.lit(1)).over(so_far).alias("_place"),
        F.sum(F.when(usable, gap).otherwise(0.0)).over(so_far).alias("_day"),
        F.sum((~usable).cast("int")).over(so_far).alias("_unknown"))
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    before = Window.partitionBy("user_id", "product_id").orderBy("_place")
    return (bought.join(orders, "order_id")
            .select("product_id", (F.col("_day") - F.lag("_day").over(before)).alias("days"),
                    (F.col("_unknown") - F.lag("_unknown").over(before)).alias("_missing"))
            .where(F.col("_missing") == 0)
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_intervals"), F.avg("days").alias("avg_days"),
                                       F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").alias("median_days")))


def first_order_basket_profile(lines: DataFrame, products: DataFrame, departments: DataFrame,
                               current: DataFrame) -> DataFrame:
    """Department mix and basket size of customers' first orders against their ``later`` ones.

    Lines of unknown products count under a NULL department.
    """
    in_order = (lines.select("order_id", "product_id")
                .join(products.select("product_id", "department_id"), "product_id", "left")
                .groupBy("order_id", "department_id").agg(F.count(F.lit(1)).alias("_n")))
    once = F.row_number().over(Window.partitionBy("order_id").orderBy("department_id")) == 1
    group = F.when(F.col("order_number") == 1, "first").otherwise("later")
    cells = (in_order.withColumn("_once", once.cast("int")).join(current.select("order_id", "order_number"), "order_id")
             .groupBy(group.alias("order_group"), "department_id")
             .agg(F.sum("_n").alias("n_lines"), F.sum("_once").alias("_orders")))
    whole = Window.partitionBy("order_group")  # one row per department
    total = F.sum("n_lines").over(whole)
    return (cells.withColumn("n_orders", F.sum("_orders").over(whole)).withColumn("_total", total)
            .join(departments.select("department_id", "department"), "department_id", "left")
            .select("order_group", "department_id", "department", "n_orders",
                    (F.col("_total") / F.col("n_orders")).alias("avg_basket_size"),
                    "n_lines", (F.col("n_lines") / F.col("_total")).alias("share")))


def substitute_products(lines: DataFrame, products: DataFrame, current: DataFrame, k: int = 5,
                        min_switches: int = 2) -> DataFrame:
    """``product_id, rank, substitute_id, n_switches, score``: up to ``k`` replacements of each product.

    A customer switches when, from one order with products of an aisle to their next such
    order, exactly one product of it went and one came. The score is the number of
    switches between two products over what their aisle's totals would lead one to
    expect, plus one, so that a few chance switches don't outrank many. Pairs need
    ``min_switches``.
    """
    aisles = products.where(F.col("aisle_id").isNotNull()).select("product_id", "aisle_id")
    held = (lines.select("order_id", "product_id").join(aisles, "product_id")
            .groupBy("order_id", "aisle_id").agg(F.collect_set("product_id").alias("_now")))
    orders = current.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_number")
    visits = Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id")
    switches = (held.join(orders, "order_id").withColumn("_before", F.lag("_now").over(visits))
                .select("aisle_id", F.array_except("_before", "_now").alias("_gone"),
                        F.array_except("_now", "_before").alias("_new"))
                .where((F.size("_gone") == 1) & (F.size("_new") == 1))
                .groupBy("aisle_id", F.col("_gone")[0].alias("product_id"), F.col("_new")[0].alias("substitute_id"))
                .agg(F.count(F.lit(1)).alias("n_switches")))
    # One row per pair of products of an aisle: bounded by the catalogue.
    n = F.sum("n_switches")
    expected = (n.over(Window.partitionBy("product_id")) * n.over(Window.partitionBy("substitute_id"))
                / n.over(Window.partitionBy("aisle_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.desc("n_switches"), "substitute_id")
    return (switches.withColumn("score", F.col("n_switches") / (expected + 1))
            .where(F.col("n_switches") >= min_switches)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "substitute_id", "n_switches", "score"))


def repeat_purchase_curve(lines: DataFrame, current: DataFrame) -> DataFrame:
    """``product_id, days, n_at_risk, n_repeats, p_repeat``: how likely a repeat purchase is within so many days.

    Every order with a product starts a spell, which ends with the customer's next order
    of that product. Without one it stays open until their last order with lines, and
    counts among those at risk up to then (the Kaplan-Meier estimate). Lengths are sums of
    the gaps between orders; a spell over a missing or impossible gap (outside 0 to 30) is left out.
    """
    customer = Window.partitionBy("user_id")
    so_far = customer.orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("days_since_prior_order")
    usable = F.coalesce(gap.between(0, 30), F.lit(False))
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    # All that concerns whole orders is worked out on one row for each.
    orders = (current.where(F.col("user_id").isNotNull()).join(baskets, "order_id", "left")
              .repartition(partitions_for(lines.sparkSession, lines.count()), "user_id").select(
        "user_id", "products", F.count(F.lit(1)).over(so_far).alias("_place"),
        F.sum(F.when(usable, gap).otherwise(0.0)).over(so_far).alias("_day"), F.count_if(~usable).over(so_far).alias("_unknown"))
        .where(F.col("products").isNotNull()))
    last = F.max(F.struct("_place", "_day", "_unknown")).over(customer)
    bought = (orders.withColumn("_last", last)
              .select("user_id", F.explode("products").alias("product_id"), "_place", "_day", "_unknown",
                      F.col("_last._day").alias("_last_day"), F.col("_last._unknown").alias("_last_unknown")))
    later = Window.partitionBy("user_id", "product_id").orderBy("_place")
    spells = (bought.withColumn("_next_day", F.lead("_day").over(later)).withColumn("_next_unknown", F.lead("_unknown").over(later))
              .where(F.coalesce("_next_unknown", "_last_unknown") == F.col("_unknown"))
              .select("product_id", (F.coalesce("_next_day", "_last_day") - F.col("_day")).alias("days"),
                      F.col("_next_day").isNotNull().alias("_repeat")))
    lengths = spells.groupBy("product_id", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_repeat").alias("n_repeats"))
    longer = Window.partitionBy("product_id").orderBy(F.desc("days"))  # at most one row a length
    shorter = Window.partitionBy("product_id").orderBy("days")
    left = 1 - F.col("n_repeats") / F.col("n_at_risk")
    return (lengths.withColumn("n_at_risk", F.sum("_n").over(longer)).where("n_repeats > 0")
            .select("product_id", "days", "n_at_risk", "n_repeats",
                    (1 - F.aggregate(F.collect_list(left).over(shorter), F.lit(1.0), lambda p, x: p * x)).alias("p_repeat")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """``cohort_week, weeks_since, cohort_size, n_active, retention``: who still orders, by the week of the first order.

    ``orders`` is the landing log. An order belongs to the customer of its latest load and
    to the UTC week, from Monday, of its first. Weeks without orders have a row too, up to
    the latest week of all.
    """
    day = F.floor(F.unix_micros("loaded_at") / 86_400_000_000)
    week = F.floor((F.min(day) + 3) / 7).cast("int")  # day 0 was a Thursday
    active = (orders.groupBy("order_id").agg(F.max_by("user_id", "loaded_at").alias("user_id"), week.alias("week"))
              .where(F.col("user_id").isNotNull()).select("user_id", "week").distinct()
              .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id"))))
    counted = active.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("n"))  # a row for each pair of weeks
    sizes = (counted.withColumn("_latest", F.max("week").over(Window.partitionBy())).where("week = cohort")
             .select("cohort", F.col("n").alias("cohort_size"), F.explode(F.sequence("cohort", "_latest")).alias("week")))
    n_active = F.coalesce("n", F.lit(0))
    return sizes.join(counted, ["cohort", "week"], "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("cohort") * 7 - 3).alias("cohort_week"), (F.col("week") - F.col("cohort")).alias("weeks_since"),
        "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"))


def overdue_products(orders: DataFrame, min_purchases: int = 3) -> DataFrame:
    """``user_id, product_id, n_purchases, last_purchase_at, avg_days``: products that a customer should have bought again.

    ``orders`` has one row per order: its customer, when it was first and last loaded
    (``ordered_at``, ``loaded_at``) and its distinct ``products``. A product is overdue if
    the time from its last purchase to the latest load of all exceeds the customer's mean
    time between purchases of it. Times are compared as whole microseconds.
    """
    now, n_orders = orders.agg(F.max(F.unix_micros("loaded_at")), F.count(F.lit(1))).first()
    parts = partitions_for(orders.sparkSession, n_orders, 100_000)  # an order has several products
    first, last = F.unix_micros("first_purchase_at"), F.unix_micros("last_purchase_at")
    gaps = F.col("n_purchases") - 1
    return (orders.where("user_id is not null").select("user_id", "ordered_at", "products").repartition(parts, "user_id")
            .select("user_id", "ordered_at", F.explode("products").alias("product_id"))
            .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_purchases"), F.min("ordered_at").alias("first_purchase_at"),
                                                  F.max("ordered_at").alias("last_purchase_at"))
            .where((F.col("n_purchases") >= max(min_purchases, 2)) & ((F.lit(now).cast("long") - last) * gaps > last - first))
            .select("user_id", "product_id", "n_purchases", "last_purchase_at", ((last - first) / gaps / 86_400e6).alias("avg_days")))
