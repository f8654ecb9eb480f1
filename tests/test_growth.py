"""What a task holds and what is shuffled don't outgrow the tables. The shop is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import history as H
from cartlens.operators import prediction as PR
from cartlens.operators import products as P
from cartlens.operators.orders import current_orders
from cartlens.plans import landing
from cartlens.session import partitions_for
from cartlens.sources import files
from tests.shop_fixture import shop, write_shop
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def tables(spark):
    return shop(spark)


def test_more_rows_get_more_partitions(spark):
    assert partitions_for(spark, 10) == spark.sparkContext.defaultParallelism
    assert partitions_for(spark, 5_000_001, rows=1000) == 5001


def test_subtotals_are_made_after_rows_are_summed(tables):
    plan = plan_of(P.sales_cube(tables["order_products_prior"], tables["products"], current_orders(tables["basket_orders"])))
    assert plan.index("Expand") < plan.index("Window")  # plans begin with their last step


def test_repeat_purchase_curve_spreads_customers_by_lines(tables):
    assert "REPARTITION_BY_NUM" in plan_of(H.repeat_purchase_curve(tables["order_products_prior"], current_orders(tables["basket_orders"])))


def test_purchases_spread_customers_by_lines(tables):
    assert "REPARTITION_BY_NUM" in plan_of(PR.purchases(tables["order_products_prior"], current_orders(tables["basket_orders"])))


def test_lines_are_dealt_out_by_order_before_they_are_grouped(tables):
    plan = plan_of(PR.purchases(tables["order_products_prior"], current_orders(tables["basket_orders"]))).splitlines()
    dealt = next(k for k, line in enumerate(plan) if "hashpartitioning(order_id" in line and "REPARTITION_BY_NUM" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    below = [line for k, line in enumerate(plan) if k > dealt and all(depth(x) > depth(plan[dealt]) for x in plan[dealt + 1:k + 1])]
    assert below and not any("Aggregate" in line for line in below)


def test_overdue_products_spread_customers_by_orders(spark):
    orders = spark.sql("SELECT 1L user_id, timestamp'2026-03-01' ordered_at, timestamp'2026-03-01' loaded_at, array(10L) products")
    assert "REPARTITION_BY_NUM" in plan_of(H.overdue_products(orders))


def test_names_join_the_lines_after_their_orders(spark, scratch, monkeypatch):
    plans, commit = [], landing.SnapshotTable.commit
    monkeypatch.setattr(landing.SnapshotTable, "commit",
                        lambda self, df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or commit(self, df))
    landing.line_mart_refresh(spark, write_shop(spark, scratch), "2026-03-01 17:00:00+00:00")
    outermost = [next(line for line in plan.splitlines() if "Join" in line) for plan in plans]
    assert len(outermost) == 2 and all("department_id" in line for line in outermost)


def test_misplaced_orders_are_stored_by_themselves(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "scratch_dir", lambda spark, name: f"{scratch}/out/{name}")
    landing.split_lines_by_eval_set(spark, write_shop(spark, scratch))
    stored = spark.read.parquet(f"{scratch}/out/classified_orders-misplaced")
    assert [tuple(r) for r in stored.collect()] == [(99, "train", "orphan")]


def test_tables_are_compared_in_partitions_by_rows(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(files, "partitions_for", lambda spark, n: asked.append(n) or 3)
    a = spark.range(5).withColumn("x", F.lit(None).cast("double"))
    assert files.compare_multisets(a, a.where("id > 0")) == (5, 4, 1)
    assert asked == [10]
