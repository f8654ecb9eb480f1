"""Purchase-history jobs: reorder flags, product histories, purchase cycles, first orders and substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import history as H
from cartlens.plans.common import ALL_LINES_CTE, CURRENT_ORDERS_CTE, all_lines, all_tagged_lines, orders_now
from cartlens.session import scratch_dir
from cartlens.sources.tables import read_table


def reorder_flag_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare each line's delivered reorder flag with the customer's earlier orders.

    Writes all lines with their expected flag to ``lines`` and those that disagree to
    ``review`` below ``out_dir``; returns line counts per source and pair of flags.
    """
    out_dir = out_dir or scratch_dir(spark, "reorder_flag_audit")
    (H.expected_reorders(all_tagged_lines(spark, base_dir), orders_now(spark, base_dir, "user_id", "order_number"))
     .write.mode("overwrite").parquet(f"{out_dir}/lines"))
    audited = spark.read.parquet(f"{out_dir}/lines")
    audited.where(F.col("reordered") != F.col("expected")).write.mode("overwrite").parquet(f"{out_dir}/review")
    return audited.groupBy("source", "reordered", "expected").agg(F.count(F.lit(1)).alias("n_lines"))


REORDER_FLAG_AUDIT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS (SELECT *, 'prior' AS source FROM order_products_prior UNION ALL SELECT *, 'train' FROM order_products_train),
p AS (SELECT DISTINCT c.user_id, t.product_id, c.order_number FROM t JOIN cur c USING (order_id))
SELECT source, reordered, expected, count(*) AS n_lines FROM (
  SELECT t.source, t.reordered, CASE WHEN t.product_id IS NULL OR c.user_id IS NULL THEN NULL
    WHEN EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p.product_id = t.product_id
                 AND p.order_number < c.order_number) THEN 1 ELSE 0 END AS expected
  FROM t LEFT JOIN cur c USING (order_id))
GROUP BY ALL
"""


def customer_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each customer bought in prior orders: how often, first, last, and orders since."""
    return H.customer_product_history(read_table(spark, base_dir, "order_products_prior"),
                                      orders_now(spark, base_dir, "user_id", "order_number"))


CUSTOMER_PRODUCT_HISTORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
h AS (SELECT c.user_id, l.product_id, count(DISTINCT order_id) AS n_orders,
             min(c.order_number) AS first_order_number, max(c.order_number) AS last_order_number
      FROM order_products_prior l JOIN cur c USING (order_id)
      WHERE c.user_id IS NOT NULL AND l.product_id IS NOT NULL GROUP BY 1, 2)
SELECT h.*, (SELECT count(*) FROM cur c WHERE c.user_id = h.user_id AND c.order_number > h.last_order_number)
  AS n_orders_since FROM h
"""


def product_purchase_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days before a customer buys the same product again, per product."""
    return H.product_purchase_cycle(all_lines(spark, base_dir),
                                    orders_now(spark, base_dir, "user_id", "order_number", "days_since_prior_order"))


PRODUCT_PURCHASE_CYCLE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
o AS (SELECT order_id, user_id, days_since_prior_order AS gap,
             row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place
      FROM cur WHERE user_id IS NOT NULL),
b AS (SELECT DISTINCT o.user_id, l.product_id, o.place FROM lines l JOIN o USING (order_id) WHERE l.product_id IS NOT NULL),
s AS (SELECT *, lag(place) OVER (PARTITION BY user_id, product_id ORDER BY place) AS earlier FROM b),
i AS (SELECT s.user_id, s.product_id, s.place, sum(o.gap) AS days
      FROM s JOIN o ON o.user_id = s.user_id AND o.place > s.earlier AND o.place <= s.place
      GROUP BY ALL HAVING bool_and(coalesce(o.gap BETWEEN 0 AND 30, false))),
r AS (SELECT product_id, days, cume_dist() OVER (PARTITION BY product_id ORDER BY days) AS below FROM i)
SELECT product_id, count(*) AS n_intervals, avg(days) AS avg_days, min(days) FILTER (WHERE below >= 0.5) AS median_days
FROM r GROUP BY product_id
"""


def first_order_basket_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket size and department mix of first orders against later ones."""
    return H.first_order_basket_profile(all_lines(spark, base_dir), read_table(spark, base_dir, "products"),
                                        read_table(spark, base_dir, "departments"),
                                        orders_now(spark, base_dir, "order_number"))


FIRST_ORDER_BASKET_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
t AS (SELECT CASE WHEN c.order_number = 1 THEN 'first' ELSE 'later' END AS order_group, l.order_id, p.department_id
      FROM lines l JOIN cur c USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id),
g AS (SELECT order_group, count(DISTINCT order_id) AS n_orders, count(*) AS total FROM t GROUP BY 1)
SELECT t.order_group, t.department_id, d.department, g.n_orders, g.total / g.n_orders AS avg_basket_size,
       count(*) AS n_lines, count(*) / g.total AS share
FROM t JOIN g USING (order_group) LEFT JOIN departments d ON d.department_id = t.department_id
GROUP BY t.order_group, t.department_id, d.department, g.n_orders, g.total
"""


def substitute_products(spark: SparkSession, base_dir: str, k: int = 5, min_switches: int = 2) -> DataFrame:
    """The products that customers of a product switch to within its aisle, best first."""
    return H.substitute_products(all_lines(spark, base_dir), read_table(spark, base_dir, "products"),
                                 orders_now(spark, base_dir, "user_id", "order_number"), k, min_switches)


def repeat_purchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely customers are to buy a product again within so many days, counting those who haven't yet."""
    return H.repeat_purchase_curve(all_lines(spark, base_dir), orders_now(spark, base_dir, "user_id", "order_number", "days_since_prior_order"))


REPEAT_PURCHASE_CURVE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
o AS (SELECT order_id, user_id, days_since_prior_order AS gap,
             row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place
      FROM cur WHERE user_id IS NOT NULL),
e AS (SELECT user_id, max(place) AS final FROM o WHERE order_id IN (SELECT order_id FROM lines) GROUP BY user_id),
b AS (SELECT DISTINCT o.user_id, l.product_id, o.place FROM lines l JOIN o USING (order_id) WHERE l.product_id IS NOT NULL),
s AS (SELECT *, lead(place) OVER (PARTITION BY user_id, product_id ORDER BY place) AS again FROM b),
t AS (SELECT s.user_id, s.product_id, s.place, s.again IS NOT NULL AS repeated,
             CASE WHEN count(o.place) = 0 THEN 0 WHEN bool_and(coalesce(o.gap BETWEEN 0 AND 30, false)) THEN sum(o.gap) END AS days
      FROM s JOIN e USING (user_id) LEFT JOIN o ON o.user_id = s.user_id AND o.place > s.place AND o.place <= coalesce(s.again, e.final)
      GROUP BY ALL),
d AS (SELECT product_id, days, count(*) AS n, count(*) FILTER (WHERE repeated) AS n_repeats
      FROM t WHERE days IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY product_id ORDER BY days DESC) AS n_at_risk FROM d)
SELECT product_id, days, n_at_risk, n_repeats,
       1 - list_product(list(1 - n_repeats / n_at_risk) OVER (PARTITION BY product_id ORDER BY days)) AS p_repeat
FROM r WHERE n_repeats > 0
"""


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who started in the same week, how many still order in each later week."""
    return H.cohort_retention(read_table(spark, base_dir, "basket_orders"))


COHORT_RETENTION_SQL = """
WITH o AS (SELECT order_id, arg_max(coalesce(user_id, -1), loaded_at) AS user_id,
                  CAST(date_trunc('week', min(loaded_at) AT TIME ZONE 'UTC') AS DATE) AS week
           FROM basket_orders GROUP BY order_id),
a AS (SELECT DISTINCT user_id, week FROM o WHERE user_id <> -1),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
w AS (SELECT cohort_week, cohort_size, unnest(range(0, 1 + ((SELECT max(week) FROM a) - cohort_week) // 7)) AS weeks_since FROM z),
n AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS n_active FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT w.*, coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / cohort_size AS retention
FROM w LEFT JOIN n USING (cohort_week, weeks_since)
"""
