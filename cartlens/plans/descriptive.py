"""Descriptive jobs: table sizes, customers, baskets, best sellers and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import lines as L
from cartlens.operators import products as P
from cartlens.operators import stats as S
from cartlens.operators import timing as T
from cartlens.operators import users as U
from cartlens.plans.common import (ALL_LINES_CTE, CURRENT_ORDERS_CTE, all_lines,
                                   all_tagged_lines, orders_now)
from cartlens.sources.tables import TABLE_NAMES, read_table


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each shop table, in one job over a union of counts."""
    tables = {name: read_table(spark, base_dir, name) for name in TABLE_NAMES}
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                    F.lit(len(df.columns)).cast("bigint").alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {name})) AS n_columns" for name in TABLE_NAMES)


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.distinct_counts(read_table(spark, base_dir, "basket_orders"),
                             all_lines(spark, base_dir, ("order_id",)))


DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM basket_orders)) AS n_users,
       (SELECT count(*) FROM (SELECT order_id FROM order_products_prior
                              UNION SELECT order_id FROM order_products_train)) AS n_orders_with_lines
"""


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.distinct_users(read_table(spark, base_dir, "basket_orders"))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM basket_orders"


def basket_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.basket_sizes(all_lines(spark, base_dir, ("order_id",)))


BASKET_SIZES_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id
"""


def small_baskets(spark: SparkSession, base_dir: str, bound: int = 30) -> DataFrame:
    return L.small_baskets(all_lines(spark, base_dir, ("order_id",)), bound)


SMALL_BASKETS_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id HAVING count(*) < 30
"""


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.basket_size_distribution(all_lines(spark, base_dir, ("order_id",)))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT basket_size, count(*) AS n_orders
FROM (SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id)
GROUP BY basket_size
"""


def union_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_lines(spark, base_dir)


UNION_LINES_SQL = """
SELECT order_id, product_id FROM order_products_prior
UNION ALL SELECT order_id, product_id FROM order_products_train
"""


def order_lookup(spark: SparkSession, base_dir: str, order_id: int | str = "1") -> DataFrame:
    """All lines of one order, from both tables, tagged with their source table.

    The id may be given as text, as order ids arrive from request parameters.
    """
    return L.order_lookup(all_tagged_lines(spark, base_dir), order_id)


ORDER_LOOKUP_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source
FROM order_products_prior WHERE order_id = 1
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS source
FROM order_products_train WHERE order_id = 1
"""


def orders_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.orders_per_user(orders_now(spark, base_dir, "user_id"))


ORDERS_PER_USER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT user_id, count(*) AS n_orders FROM cur GROUP BY user_id
"""


def avg_basket_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.avg_basket_size(orders_now(spark, base_dir, "user_id"), all_lines(spark, base_dir, ("order_id",)))


AVG_BASKET_SIZE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
sizes AS (SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id)
SELECT user_id, avg(basket_size) AS avg_basket_size
FROM cur JOIN sizes USING (order_id) GROUP BY user_id
"""


def avg_reorder_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.avg_reorder_interval(orders_now(spark, base_dir, "user_id", "days_since_prior_order"))


AVG_REORDER_INTERVAL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT user_id, avg(days_since_prior_order) AS avg_days FROM cur GROUP BY user_id
"""


def items_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.items_per_user(orders_now(spark, base_dir, "user_id"), all_lines(spark, base_dir, ("order_id",)))


ITEMS_PER_USER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE}
SELECT user_id, count(*) AS n_items FROM lines JOIN cur USING (order_id) GROUP BY user_id
"""


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.user_activity(orders_now(spark, base_dir, "user_id"), all_lines(spark, base_dir, ("order_id",)))


USER_ACTIVITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
o AS (SELECT user_id, count(*) AS n_orders FROM cur GROUP BY user_id),
i AS (SELECT user_id, count(*) AS n_items FROM lines JOIN cur USING (order_id) GROUP BY user_id)
SELECT o.user_id, n_orders, n_items FROM o JOIN i ON o.user_id IS NOT DISTINCT FROM i.user_id
"""


def user_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.user_order_profile(orders_now(spark, base_dir, "user_id", "days_since_prior_order"), all_lines(spark, base_dir, ("order_id",)))


USER_ORDER_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
sizes AS (SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id)
SELECT user_id, count(*) AS n_orders, count(basket_size) AS n_orders_with_lines,
       coalesce(sum(basket_size), 0)::BIGINT AS n_items,
       CASE WHEN count(basket_size) > 0 THEN sum(basket_size) / count(basket_size) END AS avg_basket_size,
       avg(days_since_prior_order) AS avg_days
FROM cur LEFT JOIN sizes USING (order_id) GROUP BY user_id
"""


def user_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.user_products(orders_now(spark, base_dir, "user_id"), all_lines(spark, base_dir))


USER_PRODUCTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE}
SELECT order_id, product_id, user_id FROM lines JOIN cur USING (order_id)
"""


def lines_with_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    prior = read_table(spark, base_dir, "order_products_prior")
    return U.lines_with_orders(prior, orders_now(spark, base_dir))


LINES_WITH_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, c.user_id, c.eval_set,
       c.order_number, c.order_dow, c.order_hour_of_day, c.days_since_prior_order, c.loaded_at
FROM order_products_prior l JOIN cur c USING (order_id)
"""


def orders_with_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.orders_with_size(orders_now(spark, base_dir), all_lines(spark, base_dir, ("order_id",)))


ORDERS_WITH_SIZE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
sizes AS (SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id)
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, loaded_at, basket_size
FROM cur JOIN sizes USING (order_id)
"""


def product_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.product_frequency(all_lines(spark, base_dir, ("product_id",)))


PRODUCT_FREQUENCY_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT product_id, count(*) AS n_lines FROM lines GROUP BY product_id
"""


def top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return P.top_products(all_lines(spark, base_dir, ("product_id",)), k)


TOP_PRODUCTS_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT product_id, count(*) AS n_lines FROM lines WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY n_lines DESC, product_id LIMIT 10
"""


def product_labels(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return P.product_labels(top_products(spark, base_dir, k))


PRODUCT_LABELS_SQL = f"""
SELECT product_id, n_lines, CAST(product_id AS VARCHAR) AS label FROM ({TOP_PRODUCTS_SQL})
"""


def product_reorder_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.product_reorder_rate(all_lines(spark, base_dir, ("product_id", "reordered")))


PRODUCT_REORDER_RATE_SQL = f"""
WITH {ALL_LINES_CTE}
SELECT product_id, count(*) AS n_lines, (count(*) FILTER (WHERE reordered = 1))::BIGINT AS n_reordered,
       count(reordered) AS n_known,
       CASE WHEN count(reordered) > 0 THEN (count(*) FILTER (WHERE reordered = 1)) / count(reordered) END AS reorder_rate
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
"""


def top_products_per_department(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return P.top_products_per_department(all_lines(spark, base_dir, ("product_id",)),
                                         read_table(spark, base_dir, "products"), k)


TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {ALL_LINES_CTE},
c AS (SELECT product_id, count(*) AS n_lines FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT p.department_id, c.product_id, c.n_lines,
             row_number() OVER (PARTITION BY p.department_id ORDER BY c.n_lines DESC, c.product_id) AS rank
      FROM c JOIN products p USING (product_id) WHERE p.department_id IS NOT NULL)
SELECT department_id, rank::INTEGER AS rank, product_id, n_lines FROM r WHERE rank <= 10
"""


def department_share_of_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.department_share_of_lines(all_lines(spark, base_dir, ("product_id",)),
                                       read_table(spark, base_dir, "products"),
                                       read_table(spark, base_dir, "departments"))


DEPARTMENT_SHARE_OF_LINES_SQL = f"""
WITH {ALL_LINES_CTE},
g AS (SELECT p.department_id, count(*) AS n_lines
      FROM lines l LEFT JOIN products p USING (product_id) GROUP BY p.department_id)
SELECT g.department_id, d.department, g.n_lines, g.n_lines / sum(g.n_lines) OVER () AS share
FROM g LEFT JOIN departments d USING (department_id)
"""


def aisle_share_of_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.aisle_share_of_lines(all_lines(spark, base_dir, ("product_id",)),
                                  read_table(spark, base_dir, "products"),
                                  read_table(spark, base_dir, "aisles"))


AISLE_SHARE_OF_LINES_SQL = f"""
WITH {ALL_LINES_CTE},
g AS (SELECT p.aisle_id, count(*) AS n_lines
      FROM lines l LEFT JOIN products p USING (product_id) GROUP BY p.aisle_id)
SELECT g.aisle_id, a.aisle, g.n_lines, g.n_lines / sum(g.n_lines) OVER () AS share
FROM g LEFT JOIN aisles a USING (aisle_id)
"""


def duplicate_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.duplicate_product_names(read_table(spark, base_dir, "products"))


DUPLICATE_PRODUCT_NAMES_SQL = """
WITH k AS (
  SELECT product_id,
         trim(regexp_replace(lower(nfc_normalize(product_name)), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS name_key
  FROM products WHERE product_name IS NOT NULL)
SELECT name_key, count(DISTINCT product_id) AS n_products, list_sort(list(DISTINCT product_id)) AS product_ids
FROM k GROUP BY name_key HAVING count(DISTINCT product_id) >= 2
"""


def orders_by_dow(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.orders_by_dow(orders_now(spark, base_dir, "order_dow"))


ORDERS_BY_DOW_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_dow, count(*) AS n_orders FROM cur GROUP BY order_dow
ORDER BY n_orders DESC, order_dow NULLS LAST
"""


def orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.orders_by_hour(orders_now(spark, base_dir, "order_hour_of_day"))


ORDERS_BY_HOUR_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_hour_of_day, count(*) AS n_orders FROM cur GROUP BY order_hour_of_day
ORDER BY n_orders DESC, order_hour_of_day NULLS LAST
"""


def dow_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.dow_hour_heatmap(orders_now(spark, base_dir, "order_dow", "order_hour_of_day"))


DOW_HOUR_HEATMAP_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_dow, order_hour_of_day, count(*) AS n_orders FROM cur
GROUP BY order_dow, order_hour_of_day
"""


def reorder_interval_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.reorder_interval_counts(orders_now(spark, base_dir, "days_since_prior_order"))


REORDER_INTERVAL_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT days_since_prior_order, count(*) AS n_orders FROM cur GROUP BY days_since_prior_order
"""


def basket_size_histogram(spark: SparkSession, base_dir: str, bins: int = 100,
                          below: float | None = 50) -> DataFrame:
    """Equal-width histogram of customers' mean basket sizes."""
    return S.equal_width_histogram(avg_basket_size(spark, base_dir), "avg_basket_size", bins, below)


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(floor((x - lo) / (hi - lo) * {bins}), {bins} - 1)::INTEGER AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / {bins} AS bin_lo,
       lo + (g.bin + 1) * (hi - lo) / {bins} AS bin_hi, coalesce(c.n, 0)::BIGINT AS n_users
FROM range(0, {bins}) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
"""


BASKET_SIZE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg_basket_size AS x FROM (" + AVG_BASKET_SIZE_SQL + ") WHERE avg_basket_size < 50", 100)


def reorder_interval_histogram(spark: SparkSession, base_dir: str, bins: int = 200,
                               below: float | None = None) -> DataFrame:
    """Equal-width histogram of customers' mean days between orders."""
    return S.equal_width_histogram(avg_reorder_interval(spark, base_dir), "avg_days", bins, below)


REORDER_INTERVAL_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg_days AS x FROM (" + AVG_REORDER_INTERVAL_SQL + ") WHERE avg_days IS NOT NULL", 200)


def orders_items_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r across customers of orders placed against items bought."""
    return S.pearson(user_activity(spark, base_dir), "n_orders", "n_items")


ORDERS_ITEMS_CORRELATION_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL})
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(n_orders) > 0 AND stddev_samp(n_items) > 0
            THEN covar_samp(n_orders, n_items) / (stddev_samp(n_orders) * stddev_samp(n_items)) END AS pearson_r
FROM a
"""


def basket_size_by_dow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean basket size per weekday: are weekend baskets bigger?"""
    return U.basket_size_by_dow(orders_now(spark, base_dir, "order_dow"),
                                all_lines(spark, base_dir, ("order_id",)))


BASKET_SIZE_BY_DOW_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
sizes AS (SELECT order_id, count(*) AS basket_size FROM lines GROUP BY order_id)
SELECT order_dow, count(*) AS n_orders, avg(basket_size) AS avg_basket_size
FROM cur JOIN sizes USING (order_id) GROUP BY order_dow
"""


def product_reorder_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the mean days since the previous order over the orders that bought it again."""
    return P.product_reorder_gap(all_lines(spark, base_dir, ("order_id", "product_id", "reordered")),
                                 orders_now(spark, base_dir, "days_since_prior_order"))


PRODUCT_REORDER_GAP_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE}
SELECT product_id, sum(n)::BIGINT AS n_reorders, avg(days_since_prior_order) AS avg_days
FROM (SELECT order_id, product_id, count(*) AS n FROM lines
      WHERE product_id IS NOT NULL AND reordered = 1 GROUP BY ALL)
JOIN cur USING (order_id) GROUP BY product_id
"""


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders and customers by department, aisle and weekday, with every subtotal."""
    return P.sales_cube(all_lines(spark, base_dir), read_table(spark, base_dir, "products"), orders_now(spark, base_dir, "user_id", "order_dow"))


SALES_CUBE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE}
SELECT grouping(p.department_id) = 0 AS by_department, grouping(p.aisle_id) = 0 AS by_aisle, grouping(c.order_dow) = 0 AS by_dow,
       p.department_id, p.aisle_id, c.order_dow, count(*) AS n_lines, count(DISTINCT c.order_id) AS n_orders, count(DISTINCT c.user_id) AS n_users
FROM lines l JOIN cur c USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY CUBE (p.department_id, p.aisle_id, c.order_dow)
"""
