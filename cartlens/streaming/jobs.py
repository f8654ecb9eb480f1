"""Streaming jobs. Each runs with an ``availableNow`` trigger: it processes everything
that has landed, in micro-batches, records its progress in a checkpoint and stops.
Run again with the same checkpoint, it resumes where it stopped, so a stop or a
lost executor neither drops nor repeats rows.

Keyed state lives in RocksDB state stores, outside the heap, so it may outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import is_evening, is_morning
from cartlens.operators.history import overdue_products
from cartlens.operators.orders import current_orders
from cartlens.plans.common import ALL_LINES_CTE, CURRENT_ORDERS_CTE
from cartlens.session import scratch_dir
from cartlens.sources.current_table import CurrentOrdersTable, SnapshotTable, UpdateLog
from cartlens.sources.tables import LINES, ORDERS, read_table, table_path
from cartlens.streaming.io import (line_stream, read_parquet_stream, run_until_caught_up,
                                   single_file_glob, snapshot_writer)

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered", "source"]


class Sources:
    """Where the streams read from: landed Parquet files, one folder or glob per table."""

    def __init__(self, prior: str, train: str, orders: str, max_files_per_trigger: int | None = None):
        self.prior, self.train, self.orders = prior, train, orders
        self.max_files_per_trigger = max_files_per_trigger

    @classmethod
    def from_tables(cls, base_dir: str) -> "Sources":
        return cls(single_file_glob(table_path(base_dir, "order_products_prior")),
                   single_file_glob(table_path(base_dir, "order_products_train")),
                   single_file_glob(table_path(base_dir, "basket_orders")))

    def lines(self, spark: SparkSession) -> DataFrame:
        return line_stream(spark, self.prior, self.train, LINES, self.max_files_per_trigger)

    def order_log(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.orders, ORDERS, self.max_files_per_trigger)


def _start(df: DataFrame, mode: str, checkpoint: str, writer) -> None:
    run_until_caught_up(df.writeStream.outputMode(mode).foreachBatch(writer), checkpoint)


# --- line ingestion ---------------------------------------------------------------

def ingest_lines(spark: SparkSession, sources: Sources, out_dir: str, checkpoint: str) -> DataFrame:
    """Append the distinct line rows of both tables to a Parquet line table, exactly once.

    Redelivered exact repeats are dropped by a streaming de-duplication on the
    whole row (NULLs compare equal); the file sink's commit log and the checkpoint
    make the append exactly-once across restarts.
    """
    rows = sources.lines(spark).select(*LINE_COLUMNS).dropDuplicates(LINE_COLUMNS)
    run_until_caught_up(rows.writeStream.format("parquet").option("path", out_dir), checkpoint)
    return spark.read.parquet(out_dir)


LINES_STREAM_INGEST_SQL = """
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source FROM order_products_prior
UNION
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, 'train' AS source FROM order_products_train
"""


def lines_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "lines_stream_ingest")
    return ingest_lines(spark, Sources.from_tables(base_dir), f"{work}/lines", f"{work}/_checkpoint")


# --- current orders ---------------------------------------------------------------

def upsert_orders(spark: SparkSession, sources: Sources, table_dir: str, checkpoint: str) -> DataFrame:
    """Keep a current-orders table up to date from the streamed landing log.

    Micro-batches are logged beside the checkpoint and merged into the table once, at
    the end of the run; what a stopped run left unmerged, the next one merges. The
    latest load wins, so a late older one never replaces a newer one.
    """
    table, log = CurrentOrdersTable(spark, table_dir), UpdateLog(spark, f"{checkpoint}-landed", ORDERS)
    _start(sources.order_log(spark), "append", checkpoint, log.write)
    table.merge_log(log)
    return table.read()


def orders_stream_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_dir(spark, "orders_stream_upsert")
    return upsert_orders(spark, Sources.from_tables(base_dir), f"{work}/current_orders", f"{work}/_checkpoint")


# --- running aggregates -----------------------------------------------------------

def _aggregate_to_table(spark: SparkSession, agg: DataFrame, schema: str, work: str,
                        finish=None) -> DataFrame:
    table = SnapshotTable(spark, f"{work}/result", schema)
    _start(agg, "complete", f"{work}/_checkpoint", snapshot_writer(table, finish))
    return table.read()


def _updates_to_log(spark: SparkSession, agg: DataFrame, schema: str, keys: list[str],
                    work: str, finish=None) -> DataFrame:
    """Run a keyed streaming aggregate in update mode into an update log; return the
    resolved table, or ``finish`` applied to it."""
    log = UpdateLog(spark, f"{work}/updates", schema)
    _start(agg, "update", f"{work}/_checkpoint", lambda df, batch_id: log.write(df, batch_id))
    resolved = log.read(keys)
    return finish(resolved) if finish else resolved


def running_basket_sizes(spark: SparkSession, sources: Sources, work: str) -> DataFrame:
    """Lines per order, kept in keyed state; each micro-batch logs the orders it changed."""
    agg = sources.lines(spark).groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))
    return _updates_to_log(spark, agg, "order_id bigint, basket_size bigint", ["order_id"], work)


def stream_basket_sizes(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return running_basket_sizes(spark, Sources.from_tables(base_dir),
                                work_dir or scratch_dir(spark, "stream_basket_sizes"))


def running_product_frequency(spark: SparkSession, sources: Sources, work: str) -> DataFrame:
    """Lines per product in keyed state; each micro-batch logs the products it changed."""
    agg = sources.lines(spark).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return _updates_to_log(spark, agg, "product_id bigint, n_lines bigint", ["product_id"], work)


def stream_product_frequency(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return running_product_frequency(spark, Sources.from_tables(base_dir),
                                     work_dir or scratch_dir(spark, "stream_product_frequency"))


def running_top_products(spark: SparkSession, sources: Sources, work: str, k: int = 10) -> DataFrame:
    """A best-seller list refreshed from the complete per-product counts of each micro-batch."""
    agg = (sources.lines(spark).where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines")))
    return _aggregate_to_table(
        spark, agg, "product_id bigint, n_lines bigint", work,
        finish=lambda df: df.orderBy(F.desc("n_lines"), F.asc("product_id")).limit(k))


def stream_top_products(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        k: int = 10) -> DataFrame:
    return running_top_products(spark, Sources.from_tables(base_dir),
                                work_dir or scratch_dir(spark, "stream_top_products"), k)


def running_department_dayparts(spark: SparkSession, sources: Sources, products: DataFrame,
                                departments: DataFrame, current: DataFrame, work: str) -> DataFrame:
    """Morning and evening line counts per department from streamed lines.

    Lines are joined to two static sides: the catalogue (products of known
    departments, which Spark broadcasts by its size) and the current orders, persisted so
    that micro-batches do not recompute them.
    """
    catalogue = (products.where(F.col("department_id").isNotNull())
                          .select("product_id", "department_id")
                          .join(departments.select("department_id"), "department_id", "left_semi"))
    orders = current.select("order_id", "order_hour_of_day").persist()
    hour = F.col("order_hour_of_day")
    agg = (sources.lines(spark).select("order_id", "product_id")
           .join(catalogue, "product_id").join(orders, "order_id")
           .groupBy("department_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.count_if(is_morning(hour)).alias("n_morning"),
                                         F.count_if(is_evening(hour)).alias("n_evening")))
    try:
        return _aggregate_to_table(
            spark, agg, "department_id bigint, n_lines bigint, n_morning bigint, n_evening bigint", work)
    finally:
        orders.unpersist()


STREAM_DEPARTMENT_DAYPART_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE}
SELECT p.department_id, count(*) AS n_lines,
       (count(*) FILTER (WHERE c.order_hour_of_day BETWEEN 9 AND 16))::BIGINT AS n_morning,
       (count(*) FILTER (WHERE c.order_hour_of_day BETWEEN 18 AND 23))::BIGINT AS n_evening
FROM lines l JOIN products p USING (product_id) JOIN departments d ON d.department_id = p.department_id
JOIN cur c ON c.order_id = l.order_id GROUP BY p.department_id
"""


def stream_department_daypart_counts(spark: SparkSession, base_dir: str,
                                     work_dir: str | None = None) -> DataFrame:
    return running_department_dayparts(
        spark, Sources.from_tables(base_dir), read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "departments"),
        current_orders(read_table(spark, base_dir, "basket_orders"), columns=("order_hour_of_day",)),
        work_dir or scratch_dir(spark, "stream_department_daypart_counts"))


def running_orders_by_dow_hour(spark: SparkSession, sources: Sources, work: str) -> DataFrame:
    """Order counts per (day, hour), each order counted once in its latest version.

    State holds the latest (loaded_at, day, hour) per order; each micro-batch logs
    the orders whose latest version changed, so a correction moves its order to the
    new cell when the cells are counted over the resolved log.
    """
    latest = (sources.order_log(spark).groupBy("order_id")
              .agg(F.max(F.struct("loaded_at", "order_dow", "order_hour_of_day")).alias("v"))
              .select("order_id", F.col("v.order_dow").alias("order_dow"),
                      F.col("v.order_hour_of_day").alias("order_hour_of_day")))
    return _updates_to_log(
        spark, latest, "order_id bigint, order_dow int, order_hour_of_day int", ["order_id"], work,
        finish=lambda df: df.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("n_orders")))


def stream_orders_by_dow_hour(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return running_orders_by_dow_hour(spark, Sources.from_tables(base_dir),
                                      work_dir or scratch_dir(spark, "stream_orders_by_dow_hour"))


def running_user_activity(spark: SparkSession, sources: Sources, work: str) -> DataFrame:
    """Per-customer order and item counts from the order and line streams together.

    Both streams are keyed by ``order_id``: state per order keeps its latest
    version's customer and its line count, whichever side arrives first, which is a
    symmetric join held until both sides are there. Lines that arrive before their
    order are counted once the order arrives.
    """
    orders = sources.order_log(spark).select(
        "order_id", F.struct("loaded_at", "user_id").alias("ov"), F.lit(0).alias("is_line"))
    lines = sources.lines(spark).select(
        "order_id", F.lit(None).cast("struct<loaded_at:timestamp,user_id:bigint>").alias("ov"),
        F.lit(1).alias("is_line"))
    per_order = (orders.unionByName(lines).groupBy("order_id")
                 .agg(F.max("ov").alias("ov"), F.count("ov").alias("n_loads"),
                      F.sum("is_line").alias("n_lines"))
                 .select("order_id", F.col("ov.user_id").alias("user_id"), "n_loads", "n_lines"))

    def finish(df: DataFrame) -> DataFrame:
        return (df.where(F.col("n_loads") > 0)
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").cast("bigint").alias("n_items"))
                .where(F.col("n_items") > 0))

    return _updates_to_log(spark, per_order, "order_id bigint, user_id bigint, n_loads bigint, n_lines bigint",
                           ["order_id"], work, finish)


def stream_user_activity(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return running_user_activity(spark, Sources.from_tables(base_dir),
                                 work_dir or scratch_dir(spark, "stream_user_activity"))


def running_overdue_products(spark: SparkSession, sources: Sources, work: str, min_purchases: int = 3) -> DataFrame:
    """Alerts for products that a customer is overdue to buy, from the order and line streams together.

    State per order keeps its latest version's customer, its first load and its distinct
    products, whichever side arrives first. At the end of each run the alerts are drawn up
    anew and replace the earlier ones, so an alert is withdrawn once the product is bought
    again. How the streams are split into batches and runs doesn't matter.
    """
    orders = sources.order_log(spark).select(
        "order_id", F.struct("loaded_at", "user_id").alias("version"), F.lit(None).cast("bigint").alias("product_id"))
    lines = sources.lines(spark).select(
        "order_id", F.lit(None).cast("struct<loaded_at:timestamp,user_id:bigint>").alias("version"), "product_id")
    per_order = (orders.unionByName(lines).groupBy("order_id")
                 .agg(F.max("version").alias("latest"), F.min("version.loaded_at").alias("ordered_at"),
                      F.collect_set("product_id").alias("products"))
                 .select("order_id", "latest.user_id", "latest.loaded_at", "ordered_at", "products"))
    alerts = SnapshotTable(spark, f"{work}/alerts", "user_id bigint, product_id bigint, n_purchases bigint, "
                                                    "last_purchase_at timestamp, avg_days double")
    alerts.commit(_updates_to_log(
        spark, per_order, "order_id bigint, user_id bigint, loaded_at timestamp, ordered_at timestamp, products array<bigint>",
        ["order_id"], work, lambda df: overdue_products(df, min_purchases)))
    return alerts.read()


STREAM_OVERDUE_PRODUCTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ALL_LINES_CTE},
placed AS (SELECT order_id, epoch_us(min(loaded_at)) AS placed_at FROM basket_orders GROUP BY order_id),
bought AS (SELECT DISTINCT user_id, product_id, order_id, placed_at FROM lines JOIN cur USING (order_id) JOIN placed USING (order_id)
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT user_id, product_id, count(*) AS n, min(placed_at) AS a, max(placed_at) AS b FROM bought GROUP BY ALL HAVING count(*) >= 3)
SELECT user_id, product_id, n AS n_purchases, make_timestamp(b) AS last_purchase_at, (b - a) / (n - 1) / 86400e6 AS avg_days
FROM pairs WHERE ((SELECT epoch_us(max(loaded_at)) FROM basket_orders) - b) * (n - 1) > b - a
"""


def stream_overdue_products(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return running_overdue_products(spark, Sources.from_tables(base_dir),
                                    work_dir or scratch_dir(spark, "stream_overdue_products"))


def utc_day(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(column) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def daily_load_counts(spark: SparkSession, sources: Sources, work: str,
                      allowed_lateness: str = "3 days") -> DataFrame:
    """Distinct orders loaded per UTC day, with a watermark on ``loaded_at``.

    Rows whose ``loaded_at`` is older than the latest seen minus ``allowed_lateness``
    are dropped as too late. An order loaded several times on one day counts once, and
    again on another day; ``allowed_lateness`` must be a day or more for that. Each micro-batch's per-day counts are logged under its
    batch id, so a replayed batch replaces itself, and reading sums the batches.
    """
    fresh = (sources.order_log(spark).withWatermark("loaded_at", allowed_lateness)
             .withColumn("load_date", utc_day("loaded_at")).dropDuplicatesWithinWatermark(["order_id", "load_date"]))
    log = UpdateLog(spark, f"{work}/per_batch", "load_date date, n_orders bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("load_date")
                  .agg(F.count(F.lit(1)).alias("n_orders")), batch_id)

    _start(fresh, "append", f"{work}/_checkpoint", write)
    return (log.read_all().groupBy("load_date")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders")))


STREAM_DAILY_LOAD_COUNTS_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(DISTINCT order_id) AS n_orders FROM basket_orders GROUP BY 1
"""


def stream_daily_load_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return daily_load_counts(spark, Sources.from_tables(base_dir),
                             work_dir or scratch_dir(spark, "stream_daily_load_counts"))
