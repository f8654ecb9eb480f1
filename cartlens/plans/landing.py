"""Landing jobs: validated loading, current-orders merges, result export and line checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators import line_mart as LM
from cartlens.operators import lines as L
from cartlens.operators import timing as TM
from cartlens.operators.orders import order_versions
from cartlens.plans.common import ALL_LINES_CTE, CURRENT_ORDERS_CTE, all_lines, all_tagged_lines, orders_now
from cartlens.session import scratch_dir
from cartlens.sources import files
from cartlens.sources.current_table import CurrentOrdersTable, SnapshotTable
from cartlens.sources.tables import load_tables, read_table
from cartlens.sources.validate import load_and_validate


def load_basket_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the six raw tables into clean and quarantine tables; return per-table counts."""
    return load_and_validate(spark, base_dir, out_dir or scratch_dir(spark, "load_basket_tables"))


LOAD_BASKET_TABLES_SQL = """
SELECT 'departments' AS table_name, count(*) AS n_read, count(department_id) AS n_valid,
       count(*) - count(department_id) AS n_rejected FROM departments
UNION ALL SELECT 'aisles', count(*), count(aisle_id), count(*) - count(aisle_id) FROM aisles
UNION ALL SELECT 'products', count(*), count(product_id), count(*) - count(product_id) FROM products
UNION ALL SELECT 'basket_orders', count(*), count(*) - sum(bad), sum(bad) FROM (
  SELECT CASE WHEN order_id IS NULL OR order_dow NOT BETWEEN 0 AND 6
                OR order_hour_of_day NOT BETWEEN 0 AND 23
                OR days_since_prior_order NOT BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS bad
  FROM basket_orders)
UNION ALL SELECT 'order_products_prior', count(*), count(*) - (count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL)),
  (count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL)) FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*), count(*) - (count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL)),
  (count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL)) FROM order_products_train
"""


def orders_merge_latest(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order landing log into a persistent current-orders table and return it."""
    table = CurrentOrdersTable(spark, table_dir or scratch_dir(spark, "current_orders"))
    table.merge(read_table(spark, base_dir, "basket_orders"))
    return table.read()


ORDERS_MERGE_LATEST_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number, order_dow,
       order_hour_of_day, days_since_prior_order, loaded_at FROM cur
"""


def order_version_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write every loaded version of each order with its time span; ``operators.orders.orders_as_of`` reads any past state."""
    table_dir = table_dir or scratch_dir(spark, "order_versions")
    order_versions(read_table(spark, base_dir, "basket_orders")).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


ORDER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM basket_orders QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at) = 1)
SELECT order_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to,
       user_id, lower(trim(eval_set)) AS eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order FROM v
"""


def results_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write basket sizes and weekday order counts as JSON lines and check the round trip."""
    out_dir = out_dir or scratch_dir(spark, "results_json_export")
    results = {
        "basket_size": L.basket_sizes(all_lines(spark, base_dir, ("order_id",))),
        "orders_by_dow": TM.orders_by_dow(orders_now(spark, base_dir, "order_dow")),
    }
    rows = []
    for name, result in results.items():
        # the result is written, counted and compared: compute it once
        df = result.persist()
        try:
            path = f"{out_dir}/{name}"
            files.write_json_result(df, path)
            back = files.read_json_result(spark, path, df.schema)
            rows.append((name, *files.compare_multisets(df, back)))
        finally:
            df.unpersist()
    return spark.createDataFrame(rows, "result string, n_written bigint, n_read bigint, n_differing bigint")


RESULTS_JSON_EXPORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
s AS (SELECT count(DISTINCT order_id) AS n FROM lines),
d AS (SELECT count(DISTINCT order_dow) + max(CASE WHEN order_dow IS NULL THEN 1 ELSE 0 END) AS n FROM cur)
SELECT 'basket_size' AS result, n AS n_written, n AS n_read, 0 AS n_differing FROM s
UNION ALL SELECT 'orders_by_dow', n, n, 0 FROM d
"""


def split_lines_by_eval_set(spark: SparkSession, base_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Count lines per (table, status) and write orphan and misplaced lines to a quarantine table.

    Orders are classified once, with their line counts; only those that don't match are
    joined back to their lines. They are stored by themselves, so that Spark knows how few
    they are and doesn't shuffle all lines for them.
    """
    quarantine_dir = quarantine_dir or scratch_dir(spark, "misplaced_lines")
    lines, path = all_tagged_lines(spark, base_dir), scratch_dir(spark, "classified_orders")
    counted = lines.groupBy("order_id", "source").agg(F.count(F.lit(1)).alias("n_lines"))
    L.classify_lines_by_set(counted, orders_now(spark, base_dir, "eval_set")).drop("_set").write.parquet(path)
    classified = spark.read.parquet(path)
    classified.where(F.col("status") != "match").select("order_id", "source", "status").write.parquet(f"{path}-misplaced")
    misplaced = spark.read.parquet(f"{path}-misplaced")
    (lines.join(misplaced, ["order_id", "source"]).select(*lines.columns, "status")
     .write.mode("overwrite").parquet(quarantine_dir))
    return classified.groupBy("source", "status").agg(F.sum("n_lines").alias("n_lines"))


SPLIT_LINES_BY_EVAL_SET_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS (SELECT order_id, 'prior' AS source FROM order_products_prior
      UNION ALL SELECT order_id, 'train' FROM order_products_train)
SELECT source, CASE WHEN c.order_id IS NULL THEN 'orphan'
                    WHEN lower(trim(c.eval_set)) = source THEN 'match' ELSE 'mismatch' END AS status,
       count(*) AS n_lines
FROM t LEFT JOIN cur c USING (order_id) GROUP BY ALL
"""


def line_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.line_quality_report(all_tagged_lines(spark, base_dir),
                                 read_table(spark, base_dir, "basket_orders"),
                                 read_table(spark, base_dir, "products"))


LINE_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, 'prior' AS source FROM order_products_prior
           UNION ALL SELECT *, 'train' FROM order_products_train),
base AS (
  SELECT source, count(*) AS n_rows, (count(*) FILTER (WHERE product_id IS NULL))::BIGINT AS n_null_product,
         (count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))::BIGINT AS n_unknown_product,
         (count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM basket_orders)))::BIGINT AS n_orphan
  FROM t GROUP BY source),
d AS (SELECT DISTINCT * FROM t),
rep AS (SELECT source, count(*) AS n_distinct, count(product_id) AS n_distinct_p FROM d GROUP BY source),
pairs AS (SELECT source, count(*) AS n_pairs FROM (SELECT DISTINCT source, order_id, product_id FROM d
          WHERE product_id IS NOT NULL) GROUP BY source)
SELECT source, n_rows, n_null_product, n_unknown_product, n_orphan,
       n_rows - n_distinct AS n_exact_repeats, n_distinct_p - coalesce(n_pairs, 0) AS n_repeated_product
FROM base JOIN rep USING (source) LEFT JOIN pairs USING (source)
"""


def line_mart_refresh(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01 00:00:00+00:00",
                      table_dir: str | None = None) -> DataFrame:
    """Write the wide line table from the orders loaded before ``cutoff``, then bring it up to date with the rest.

    The written table also holds when each line's order was loaded, which later
    updates compare with. The cutoff doesn't change the final table.
    """
    tables = load_tables(spark, base_dir)
    lines = L.tagged_lines(tables["order_products_prior"], tables["order_products_train"])
    loads, early = tables["basket_orders"], F.col("loaded_at") < F.lit(cutoff).cast("timestamp")
    mart = SnapshotTable(spark, table_dir or scratch_dir(spark, "line_mart"), LM.SCHEMA)
    order = [part.split()[0] for part in LM.SCHEMA.split(",")]
    names = tables["products"], tables["aisles"], tables["departments"]
    mart.commit(LM.with_names(LM.with_orders(LM.unmatched_lines(lines), loads.where(early)), *names).select(*order))
    # Names are read anew from the catalogue, which spares shuffling them with the lines.
    mart.commit(LM.with_names(LM.with_orders(mart.read().drop(*LM.NAMES), loads.where(~early)), *names).select(*order))
    return mart.read().drop("order_loaded_at")


LINE_MART_REFRESH_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS (SELECT 'prior' AS source, * FROM order_products_prior UNION ALL SELECT 'train', * FROM order_products_train)
SELECT source, t.order_id, t.product_id, add_to_cart_order, reordered, user_id, order_number, order_dow,
       order_hour_of_day, product_name, aisle, department
FROM t LEFT JOIN cur USING (order_id) LEFT JOIN products p ON p.product_id = t.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id
"""
