"""Time-of-day jobs for one department or product-name segment, and for all departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import WEEKEND_DAYS
from cartlens.operators import confidence as C
from cartlens.operators import stats as S
from cartlens.operators import timing as T
from cartlens.plans.common import ALL_LINES_CTE, CURRENT_ORDERS_CTE, all_lines, orders_now
from cartlens.session import scratch_dir
from cartlens.sources.tables import read_table

DEFAULT_DEPARTMENT = "alcohol"
DEFAULT_PATTERN = "%Ice Cream%"
# Order columns a segment needs.
SEGMENT_ORDER_COLUMNS = ("order_dow", "order_hour_of_day")


def department_grid(spark: SparkSession, base_dir: str,
                    department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Line counts per (day, hour) of one department's segment."""
    chosen = T.department_products(read_table(spark, base_dir, "products"),
                                   read_table(spark, base_dir, "departments"), department)
    return T.segment_grid(all_lines(spark, base_dir), chosen, orders_now(spark, base_dir, *SEGMENT_ORDER_COLUMNS))


def pattern_grid(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Line counts per (day, hour) of the products whose name matches ``pattern``."""
    chosen = T.pattern_products(read_table(spark, base_dir, "products"), pattern)
    return T.segment_grid(all_lines(spark, base_dir), chosen, orders_now(spark, base_dir, *SEGMENT_ORDER_COLUMNS))


def all_departments_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts per (department_id, day, hour) for every department at once."""
    products = read_table(spark, base_dir, "products")
    chosen = products.where(F.col("department_id").isNotNull()).select("product_id", "department_id")
    return T.segment_grid(all_lines(spark, base_dir), chosen, orders_now(spark, base_dir, *SEGMENT_ORDER_COLUMNS),
                          group=["department_id"])


# Reference SQL: one department's lines with their current order.
_DEPARTMENT_SEGMENT_CTE = f"""{CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
seg AS (
  SELECT c.order_dow, c.order_hour_of_day, d.department
  FROM lines l JOIN products p USING (product_id)
  JOIN departments d ON d.department_id = p.department_id
  JOIN cur c ON c.order_id = l.order_id
  WHERE d.department = 'alcohol')"""

_PATTERN_SEGMENT_CTE = f"""{CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
seg AS (
  SELECT c.order_dow, c.order_hour_of_day, p.product_name
  FROM lines l JOIN products p USING (product_id)
  JOIN cur c ON c.order_id = l.order_id
  WHERE p.product_name LIKE '%Ice Cream%')"""

# Chi-square upper-tail probability in SQL: 1 minus the series of the regularised
# lower incomplete gamma function P(dof / 2, stat / 2).
_P_VALUE_SQL = """(SELECT 1 - sum(exp((({dof}) / 2.0 + n) * ln(greatest(({stat}) / 2.0, 1e-300))
                       - ({stat}) / 2.0 - lgamma(({dof}) / 2.0 + n + 1)))
   FROM range(0, 20000) r(n))"""

_DAYPART_COUNTS = """count(*) AS n_lines,
  (count(*) FILTER (WHERE order_hour_of_day BETWEEN 9 AND 16))::BIGINT AS n_morning,
  (count(*) FILTER (WHERE order_hour_of_day BETWEEN 18 AND 23))::BIGINT AS n_evening"""


def department_lines(spark: SparkSession, base_dir: str,
                     department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """One row per line of the department, with its order's day and hour."""
    chosen = T.department_products(read_table(spark, base_dir, "products"),
                                   read_table(spark, base_dir, "departments"), department)
    return (T.segment_lines(all_lines(spark, base_dir), chosen, orders_now(spark, base_dir, *SEGMENT_ORDER_COLUMNS))
            .select("order_dow", "order_hour_of_day", F.lit(department).alias("department")))


DEPARTMENT_LINES_SQL = f"WITH {_DEPARTMENT_SEGMENT_CTE} SELECT order_dow, order_hour_of_day, department FROM seg"


def product_lines(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per line of a matching product, with its order hour and the stored name."""
    chosen = T.pattern_products(read_table(spark, base_dir, "products"), pattern)
    return (T.segment_lines(all_lines(spark, base_dir), chosen, orders_now(spark, base_dir, *SEGMENT_ORDER_COLUMNS),
                            extra=["product_name"])
            .select("order_hour_of_day", "product_name"))


PRODUCT_LINES_SQL = f"WITH {_PATTERN_SEGMENT_CTE} SELECT order_hour_of_day, product_name FROM seg"


def daypart_share(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return T.daypart_share(department_grid(spark, base_dir, department))


DAYPART_SHARE_SQL = f"""
WITH {_DEPARTMENT_SEGMENT_CTE}
SELECT *, CASE WHEN n_lines > 0 THEN n_morning / n_lines END AS morning_share,
       CASE WHEN n_lines > 0 THEN n_evening / n_lines END AS evening_share
FROM (SELECT {_DAYPART_COUNTS} FROM seg)
"""


def dow_daypart_counts(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                       days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    return T.dow_daypart_counts(department_grid(spark, base_dir, department), days)


DOW_DAYPART_COUNTS_SQL = f"""
WITH {_DEPARTMENT_SEGMENT_CTE}
SELECT d.order_dow::INTEGER AS order_dow,
       (count(*) FILTER (WHERE order_hour_of_day BETWEEN 9 AND 16))::BIGINT AS n_morning,
       (count(*) FILTER (WHERE order_hour_of_day BETWEEN 18 AND 23))::BIGINT AS n_evening
FROM (VALUES (6), (0), (1)) d(order_dow) LEFT JOIN seg s ON s.order_dow = d.order_dow
GROUP BY d.order_dow
"""


def weekend_daypart_share(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                          days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    return T.weekend_daypart_share(dow_daypart_counts(spark, base_dir, department, days))


WEEKEND_DAYPART_SHARE_SQL = f"""
WITH c AS ({DOW_DAYPART_COUNTS_SQL})
SELECT CASE WHEN sum(n_morning) + sum(n_evening) > 0 THEN sum(n_morning) / (sum(n_morning) + sum(n_evening)) END AS morning_share,
       CASE WHEN sum(n_morning) + sum(n_evening) > 0 THEN sum(n_evening) / (sum(n_morning) + sum(n_evening)) END AS evening_share
FROM c
"""


def department_by_dow(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return T.volume_by(department_grid(spark, base_dir, department), "order_dow")


DEPARTMENT_BY_DOW_SQL = f"""
WITH {_DEPARTMENT_SEGMENT_CTE}
SELECT order_dow, count(*) AS n_lines FROM seg GROUP BY order_dow ORDER BY order_dow DESC
"""


def department_by_hour(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return T.volume_by(department_grid(spark, base_dir, department), "order_hour_of_day")


DEPARTMENT_BY_HOUR_SQL = f"""
WITH {_DEPARTMENT_SEGMENT_CTE}
SELECT order_hour_of_day, count(*) AS n_lines FROM seg GROUP BY order_hour_of_day
ORDER BY order_hour_of_day DESC
"""


def product_daypart_counts(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return T.daypart_counts(pattern_grid(spark, base_dir, pattern))


PRODUCT_DAYPART_COUNTS_SQL = f"WITH {_PATTERN_SEGMENT_CTE} SELECT {_DAYPART_COUNTS} FROM seg"


def hourly_features(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return T.hourly_features(pattern_grid(spark, base_dir, pattern))


HOURLY_FEATURES_SQL = f"""
WITH {_PATTERN_SEGMENT_CTE}
SELECT order_hour_of_day, count(*) AS n_lines,
       [order_hour_of_day::DOUBLE, count(*)::DOUBLE] AS features
FROM seg WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day
"""


def department_daypart_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.department_daypart_all(all_departments_grid(spark, base_dir),
                                    read_table(spark, base_dir, "departments"))


DEPARTMENT_DAYPART_ALL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
seg AS (SELECT p.department_id, c.order_hour_of_day
        FROM lines l JOIN products p USING (product_id) JOIN cur c ON c.order_id = l.order_id),
g AS (SELECT department_id, {_DAYPART_COUNTS} FROM seg GROUP BY department_id)
SELECT d.department_id, d.department, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_morning, 0)::BIGINT AS n_morning, coalesce(n_evening, 0)::BIGINT AS n_evening,
       CASE WHEN n_lines > 0 THEN n_morning / n_lines END AS morning_share,
       CASE WHEN n_lines > 0 THEN n_evening / n_lines END AS evening_share
FROM departments d LEFT JOIN g USING (department_id)
"""


def _long_cells(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Day x daypart cells in long form: one row per (group, day, daypart)."""
    return cells.select(*group, "order_dow", F.explode(F.array(
        F.struct(F.lit("morning").alias("daypart"), F.col("n_morning").alias("n")),
        F.struct(F.lit("evening").alias("daypart"), F.col("n_evening").alias("n")))).alias("c")
    ).select(*group, "order_dow", "c.daypart", "c.n")


def chi_square_dow_daypart(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                           days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """Chi-square test of weekend day against daypart for one department's lines."""
    cells = _long_cells(dow_daypart_counts(spark, base_dir, department, days))
    return (S.chi_square_independence(cells, "order_dow", "daypart", "n")
            .select("statistic", "dof", "p_value"))


CHI_SQUARE_DOW_DAYPART_SQL = f"""
WITH c AS ({DOW_DAYPART_COUNTS_SQL}),
cells AS (SELECT order_dow, 'm' AS dp, n_morning AS o FROM c UNION ALL SELECT order_dow, 'e', n_evening FROM c),
t AS (SELECT *, sum(o) OVER (PARTITION BY order_dow) AS rt, sum(o) OVER (PARTITION BY dp) AS ct FROM cells),
k AS (SELECT *, sum(o) OVER () AS n FROM t WHERE rt > 0 AND ct > 0),
s AS (SELECT sum((o - rt * ct / n) ^ 2 / (rt * ct / n)) AS stat,
             ((count(DISTINCT order_dow) - 1) * (count(DISTINCT dp) - 1))::INTEGER AS dof FROM k)
SELECT CASE WHEN dof > 0 THEN stat END AS statistic, coalesce(dof, 0)::INTEGER AS dof,
       CASE WHEN dof > 0 THEN {_P_VALUE_SQL.format(dof="dof", stat="stat")} END AS p_value
FROM s
"""


def department_chi_square_all(spark: SparkSession, base_dir: str,
                              days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """The weekend day x daypart chi-square test for every department.

    Every department gets all of its day x daypart cells, zeros included, by a join
    of the (small) department list with the listed days.
    """
    grid = all_departments_grid(spark, base_dir)
    counts = T.dow_daypart_counts(grid, days, group=["department_id"])
    departments = read_table(spark, base_dir, "departments").select("department_id")
    frame = departments.withColumn("order_dow", F.explode(F.array(*[F.lit(int(d)) for d in days])))
    full = (frame.join(counts, ["department_id", "order_dow"], "left")
            .select("department_id", "order_dow",
                    F.coalesce("n_morning", F.lit(0)).alias("n_morning"),
                    F.coalesce("n_evening", F.lit(0)).alias("n_evening")))
    return S.chi_square_independence(_long_cells(full, ["department_id"]), "order_dow", "daypart",
                                     "n", group=["department_id"])


DEPARTMENT_CHI_SQUARE_ALL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
seg AS (SELECT p.department_id, c.order_dow, c.order_hour_of_day
        FROM lines l JOIN products p USING (product_id) JOIN cur c ON c.order_id = l.order_id),
frame AS (SELECT d.department_id, w.order_dow, dp.daypart
          FROM departments d, (VALUES (6), (0), (1)) w(order_dow), (VALUES ('m'), ('e')) dp(daypart)),
cells AS (SELECT f.department_id, f.order_dow, f.daypart,
                 count(s.department_id) AS o
          FROM frame f LEFT JOIN seg s ON s.department_id = f.department_id AND s.order_dow = f.order_dow
               AND ((f.daypart = 'm' AND s.order_hour_of_day BETWEEN 9 AND 16)
                 OR (f.daypart = 'e' AND s.order_hour_of_day BETWEEN 18 AND 23))
          GROUP BY ALL),
t AS (SELECT *, sum(o) OVER (PARTITION BY department_id, order_dow) AS rt,
             sum(o) OVER (PARTITION BY department_id, daypart) AS ct FROM cells),
k AS (SELECT *, sum(o) OVER (PARTITION BY department_id) AS n FROM t WHERE rt > 0 AND ct > 0),
s AS (SELECT department_id, sum((o - rt * ct / n) ^ 2 / (rt * ct / n)) AS stat,
             ((count(DISTINCT order_dow) - 1) * (count(DISTINCT daypart) - 1))::INTEGER AS dof
      FROM k GROUP BY department_id),
tot AS (SELECT department_id, sum(o)::BIGINT AS n_cells FROM cells GROUP BY department_id)
SELECT tot.department_id, n_cells, CASE WHEN dof > 0 THEN stat END AS statistic,
       coalesce(dof, 0)::INTEGER AS dof,
       CASE WHEN dof > 0 THEN {_P_VALUE_SQL.format(dof="dof", stat="stat")} END AS p_value
FROM tot LEFT JOIN s USING (department_id)
"""


def chi_square_hour_uniform(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Goodness of fit of a product segment's lines per hour against an even spread."""
    per_hour = (pattern_grid(spark, base_dir, pattern)
                .groupBy("order_hour_of_day").agg(F.sum("n_lines").alias("n_lines")))
    return S.chi_square_uniform(per_hour, "order_hour_of_day", range(24))


CHI_SQUARE_HOUR_UNIFORM_SQL = f"""
WITH {_PATTERN_SEGMENT_CTE},
h AS (SELECT g.h, count(s.order_hour_of_day) AS o FROM range(0, 24) g(h)
      LEFT JOIN seg s ON s.order_hour_of_day = g.h GROUP BY g.h),
t AS (SELECT sum(o) AS n FROM h),
x AS (SELECT n::BIGINT AS n_lines, CASE WHEN n > 0 THEN sum((o - n / 24.0) ^ 2 / (n / 24.0)) END AS stat
      FROM h, t GROUP BY n)
SELECT n_lines, stat AS statistic, 23 AS dof,
       CASE WHEN stat IS NOT NULL THEN {_P_VALUE_SQL.format(dof="23", stat="stat")} END AS p_value
FROM x
"""


def department_morning_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sure each department's morning share is, given that a customer's purchases resemble each other."""
    departments, path = read_table(spark, base_dir, "departments"), scratch_dir(spark, "customer_departments")
    (C.customer_departments(all_lines(spark, base_dir), read_table(spark, base_dir, "products"), departments,
                            orders_now(spark, base_dir, "user_id", "order_hour_of_day")).write.parquet(path))
    return C.department_morning_confidence(spark.read.parquet(path), departments)


def name_word_dayparts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word in product names, how much of what carries it is bought in the morning and in the evening."""
    return T.name_word_dayparts(all_lines(spark, base_dir), read_table(spark, base_dir, "products"), orders_now(spark, base_dir, "order_hour_of_day"))


NAME_WORD_DAYPARTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
w AS (SELECT product_id, unnest(list_distinct(regexp_extract_all(
        replace(lower(nfc_normalize(product_name)), 'ß', 'ss'), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM products),
n AS (SELECT l.product_id, {_DAYPART_COUNTS} FROM lines l JOIN cur USING (order_id) GROUP BY l.product_id)
SELECT word, count(*) AS n_products, coalesce(sum(n_lines), 0) AS n_lines,
       coalesce(sum(n_morning), 0) AS n_morning, coalesce(sum(n_evening), 0) AS n_evening
FROM w LEFT JOIN n USING (product_id) GROUP BY word
"""
