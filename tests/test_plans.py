"""Physical plans: pushdown, pruning, partial aggregation, no Python in the hot path."""

import os

import pytest

from cartlens.plans import descriptive, timing


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(spark, data_root):
    # plans are checked on a session without cached tables from other tests
    spark.catalog.clearCache()
    return os.path.join(data_root, "sf0.001")


def test_top_products_is_a_take_ordered(spark, base):
    plan = plan_of(descriptive.top_products(spark, base))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, base):
    plan = plan_of(descriptive.basket_sizes(spark, base))
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_segment_filter_reaches_the_scan(spark, base):
    plan = plan_of(timing.daypart_share(spark, base))
    assert "PushedFilters: [IsNotNull(department), EqualTo(department,alcohol)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_orders_combine_before_the_shuffle(spark, base):
    plan = plan_of(descriptive.orders_per_user(spark, base))
    assert "partial_max" in plan


def test_per_customer_join_needs_no_extra_shuffle(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(descriptive.user_order_profile(spark, base))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # one shuffle for the orders, one for the line counts, one for the customers
    assert plan.count("Exchange hashpartitioning") == 3


def test_catalogue_joins_are_left_to_spark(spark, base):
    assert "BroadcastHashJoin" in plan_of(descriptive.top_products_per_department(spark, base))
    assert "SortAggregate" not in plan_of(descriptive.orders_by_dow(spark, base))
