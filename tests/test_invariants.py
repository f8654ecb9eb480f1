"""Laws the results obey whatever the data: totals, closure, shares and partitioning."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import lines as L
from cartlens.operators import users as U
from cartlens.operators.orders import current_orders
from cartlens.plans import descriptive
from cartlens.plans.common import all_lines, orders_now
from cartlens.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def test_basket_sizes_sum_to_lines(spark, base):
    n_lines = all_lines(spark, base).count()
    assert descriptive.basket_sizes(spark, base).agg(F.sum("basket_size")).first()[0] == n_lines
    dist = descriptive.basket_size_distribution(spark, base)
    assert dist.agg(F.sum(F.col("basket_size") * F.col("n_orders"))).first()[0] == n_lines
    assert descriptive.product_frequency(spark, base).agg(F.sum("n_lines")).first()[0] == n_lines


def test_histograms_count_every_value(spark, base):
    values = descriptive.avg_basket_size(spark, base).where(F.col("avg_basket_size") < 50).count()
    hist = descriptive.basket_size_histogram(spark, base)
    assert hist.count() == 100 and hist.agg(F.sum("n_users")).first()[0] == values
    values = descriptive.avg_reorder_interval(spark, base).where(F.col("avg_days").isNotNull()).count()
    assert descriptive.reorder_interval_histogram(spark, base).agg(F.sum("n_users")).first()[0] == values


def test_shares_sum_to_one(spark, base):
    for df in (descriptive.department_share_of_lines(spark, base), descriptive.aisle_share_of_lines(spark, base)):
        assert df.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_heatmap_rolls_up_to_weekdays(spark, base):
    by_dow = {r.order_dow: r.n_orders for r in descriptive.orders_by_dow(spark, base).collect()}
    rolled = {r.order_dow: r.n for r in descriptive.dow_hour_heatmap(spark, base)
              .groupBy("order_dow").agg(F.sum("n_orders").alias("n")).collect()}
    assert rolled == by_dow


def test_profile_items_cover_lines_with_orders(spark, base):
    profile = descriptive.user_order_profile(spark, base)
    with_order = all_lines(spark, base).join(orders_now(spark, base).select("order_id"), "order_id").count()
    assert profile.agg(F.sum("n_items")).first()[0] == with_order


def test_partitioning_changes_nothing(spark, base):
    prior = read_table(spark, base, "order_products_prior")
    train = read_table(spark, base, "order_products_train")
    orders = read_table(spark, base, "basket_orders")

    def result(n):
        lines = L.union_lines(prior.repartition(n), train.repartition(n))
        current = current_orders(orders.repartition(n))
        return sorted(map(tuple, U.user_order_profile(current, lines).collect()), key=str)

    assert result(1) == result(13)


def test_current_orders_are_unique_and_latest(spark, base):
    orders = read_table(spark, base, "basket_orders")
    current = current_orders(orders)
    assert current.count() == orders.select("order_id").distinct().count()
    latest = orders.groupBy("order_id").agg(F.max("loaded_at").alias("m"))
    assert current.join(latest, "order_id").where(F.col("loaded_at") != F.col("m")).count() == 0
