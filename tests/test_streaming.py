"""Streaming jobs: stopping and resuming from the checkpoint gives the batch result."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import lines as L
from cartlens.operators import products as P
from cartlens.operators import timing as T
from cartlens.operators import users as U
from cartlens.operators.orders import current_orders
from cartlens.sources.tables import LINES, ORDERS, read_table
from cartlens.streaming import jobs
from tests.compare import assert_same, duck, rows_of_spark


def land(spark, df, folder, n_files, order_col):
    """Split a table into numbered files, as a landing folder would receive them."""
    parts = df.withColumn("_f", F.abs(F.hash(order_col)) % n_files)
    for i in range(n_files):
        parts.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def stage(spark, staged, live, names):
    """Move landed files into the watched folders (copy via Spark)."""
    for name in names:
        spark.read.parquet(f"{staged}/{name}").coalesce(1).write.mode("append").parquet(f"{live}/{name.split('/')[0]}")


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "odd")
    root = str(tmp_path_factory.mktemp("landing"))
    tables = {n: read_table(spark, base, n) for n in
              ("order_products_prior", "order_products_train", "basket_orders")}
    for name, df in tables.items():
        land(spark, df, f"{root}/staged/{name}", 4, "order_id")
    return base, root, tables


def run_in_two_stops(spark, root, work, run):
    """Land half the files, run, land the rest, run again on the same checkpoint, run once more."""
    live = f"{root}/live-{os.path.basename(work)}"
    names = ("order_products_prior", "order_products_train", "basket_orders")
    for i in range(2):
        stage(spark, f"{root}/staged", live, [f"{n}/part{i:03d}" for n in names])
    src = jobs.Sources(f"{live}/order_products_prior", f"{live}/order_products_train",
                       f"{live}/basket_orders", max_files_per_trigger=1)
    run(src)
    for i in range(2, 4):
        stage(spark, f"{root}/staged", live, [f"{n}/part{i:03d}" for n in names])
    run(src)
    return run(src)


def lines_of(tables):
    return L.union_lines(tables["order_products_prior"], tables["order_products_train"])


def test_lines_ingest_resumes_without_loss_or_duplication(spark, landed, scratch):
    _, root, tables = landed
    out = run_in_two_stops(spark, root, f"{scratch}/ingest",
                           lambda s: jobs.ingest_lines(spark, s, f"{scratch}/ingest/lines", f"{scratch}/ingest/ck"))
    want = L.tagged_lines(tables["order_products_prior"], tables["order_products_train"]).distinct()
    assert rows_of_spark(out, want.columns) == rows_of_spark(want)


def test_orders_upsert_matches_batch_merge(spark, landed, scratch):
    _, root, tables = landed
    out = run_in_two_stops(spark, root, f"{scratch}/upsert",
                           lambda s: jobs.upsert_orders(spark, s, f"{scratch}/upsert/t", f"{scratch}/upsert/ck"))
    want = current_orders(tables["basket_orders"], clean_set=True)
    assert rows_of_spark(out, want.columns) == rows_of_spark(want)


@pytest.mark.parametrize("name", ["basket_sizes", "product_frequency", "top_products", "orders_by_dow_hour",
                                  "user_activity"])
def test_running_aggregates_match_batch(spark, landed, scratch, name):
    _, root, tables = landed
    lines = lines_of(tables)
    current = current_orders(tables["basket_orders"])
    runs = {
        "basket_sizes": (jobs.running_basket_sizes, L.basket_sizes(lines)),
        "product_frequency": (jobs.running_product_frequency, P.product_frequency(lines)),
        "top_products": (jobs.running_top_products, P.top_products(lines, 10)),
        "orders_by_dow_hour": (jobs.running_orders_by_dow_hour, T.dow_hour_heatmap(current)),
        "user_activity": (jobs.running_user_activity, U.user_activity(current, lines)),
    }
    job, want = runs[name]
    work = f"{scratch}/{name}"
    out = run_in_two_stops(spark, root, work, lambda s: job(spark, s, work))
    assert rows_of_spark(out, want.columns) == rows_of_spark(want)


def test_department_dayparts_match_batch(spark, landed, scratch):
    base, root, tables = landed
    products, departments = read_table(spark, base, "products"), read_table(spark, base, "departments")
    current = current_orders(tables["basket_orders"])
    work = f"{scratch}/dept"
    out = run_in_two_stops(spark, root, work, lambda s: jobs.running_department_dayparts(
        spark, s, products, departments, current, work))
    grid = T.segment_grid(lines_of(tables), products.where(F.col("department_id").isNotNull())
                          .select("product_id", "department_id"), current, group=["department_id"])
    want = (T.department_daypart_all(grid, departments).where(F.col("n_lines") > 0)
            .select("department_id", "n_lines", "n_morning", "n_evening"))
    assert rows_of_spark(out, want.columns) == rows_of_spark(want)


def test_overdue_products_match_reference_after_stops(spark, landed, scratch):
    base, root, _ = landed
    work = f"{scratch}/overdue"
    out = run_in_two_stops(spark, root, work, lambda s: jobs.running_overdue_products(spark, s, work))
    assert out.count() > 0
    assert_same(out, duck(base), jobs.STREAM_OVERDUE_PRODUCTS_SQL)


def test_alert_is_withdrawn_when_the_product_is_bought(spark, scratch):
    """Made-up orders: customer 1 buys product 5 every day, then pauses for three days."""
    def arrive(orders, lines):
        rows = [(o, u, "prior", 1, 0, 9, None, dt.datetime(2026, 3, day)) for o, u, day in orders]
        if rows:
            spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        for name in ("prior", "train"):
            found = [(o, p, 1, 0) for o, p in lines if name == "prior"]
            spark.createDataFrame(found, LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        source = jobs.Sources(f"{scratch}/prior", f"{scratch}/train", f"{scratch}/orders")
        return [(r.user_id, r.product_id, r.n_purchases, r.avg_days)
                for r in jobs.running_overdue_products(spark, source, f"{scratch}/work").collect()]

    assert arrive([(1, 1, 1), (2, 1, 2)], [(1, 5), (2, 5), (3, 5)]) == []  # the third order is still to come
    assert arrive([(3, 1, 3), (9, 2, 6)], []) == [(1, 5, 3, 1.0)]
    assert arrive([(4, 1, 6)], [(4, 5), (4, 5)]) == []


def test_daily_load_counts_drop_only_late_rows(spark, landed, scratch):
    _, root, tables = landed
    orders = tables["basket_orders"]
    live = f"{scratch}/daily_live"
    # Land the log in load-time order, one week-sized slice per file.
    by_week = orders.withColumn("_w", F.weekofyear("loaded_at"))
    weeks = sorted(r._w for r in by_week.select("_w").distinct().collect())
    for w in weeks:
        by_week.where(F.col("_w") == w).drop("_w").coalesce(1).write.mode("append").parquet(live)
    src = jobs.Sources(f"{scratch}/none", f"{scratch}/none", live, max_files_per_trigger=1)
    work = f"{scratch}/daily"
    out = jobs.daily_load_counts(spark, src, work, "3 days")
    exact = (orders.groupBy(F.to_date("loaded_at").alias("load_date"))
             .agg(F.count_distinct("order_id").alias("n")))
    want = {r.load_date: r.n for r in exact.collect()}
    assert {r.load_date: r.n_orders for r in out.collect()} == want
    # A file of loads from the first week arriving after everything else is too late.
    late = (orders.where(F.col("loaded_at") < F.lit("2026-02-07").cast("timestamp"))
            .withColumn("order_id", F.col("order_id") + 10**12))
    late.coalesce(1).write.mode("append").parquet(live)
    again = {r.load_date: r.n_orders for r in jobs.daily_load_counts(spark, src, work, "3 days").collect()}
    assert again == want
