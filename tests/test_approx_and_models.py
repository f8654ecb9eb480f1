"""Approximate results stay within their bounds; models reach their quality floor."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import prediction as PR
from cartlens.plans import approx, models
from cartlens.plans.common import all_lines, orders_now
from cartlens.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_users_within_five_percent(spark, base):
    est = approx.approx_distinct_users(spark, base).first().n_users_estimate
    exact = read_table(spark, base, "basket_orders").where(F.col("user_id").isNotNull()) \
        .select("user_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_basket_size_quantiles_within_ten_percent(spark, base):
    sizes = sorted(r.c for r in all_lines(spark, base, ("order_id",)).groupBy("order_id")
                   .agg(F.count(F.lit(1)).alias("c")).collect())
    for row in approx.approx_basket_size_quantiles(spark, base).collect():
        exact = sizes[math.ceil(row.q * len(sizes)) - 1]
        assert abs(row.value - exact) <= 0.1 * exact


def test_heavy_products_bounds(spark, base):
    lines = all_lines(spark, base, ("product_id",)).where(F.col("product_id").isNotNull())
    total = lines.count()
    exact = {r.product_id: r.n for r in lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.product_id: r.n_lines_estimate for r in approx.approx_heavy_products(spark, base).collect()}
    assert all(exact[p] >= 0.009 * total for p in got)
    assert all(p in got for p, n in exact.items() if n >= 0.011 * total)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in got)


def test_distinct_products_per_department(spark, base):
    catalogue = read_table(spark, base, "products").select("product_id", "department_id")
    exact = {r.department_id: r.n for r in all_lines(spark, base, ("product_id",)).join(catalogue, "product_id")
             .groupBy("department_id").agg(F.count_distinct("product_id").alias("n")).collect()}
    got = {r.department_id: r.n_products_estimate
           for r in approx.approx_distinct_products_per_department(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_reorder_model_auc(spark, data_root, scratch):
    for scale in ("sf0.001", "sf0.01"):
        base = os.path.join(data_root, scale)
        scored = models.reorder_prediction(spark, base, out_dir=f"{scratch}/{scale}")
        rows = scored.collect()
        assert all(0.0 <= r.p_reorder <= 1.0 for r in rows)
        assert len({(r.order_id, r.product_id) for r in rows}) == len(rows)
        auc = spark.read.json(f"{scratch}/{scale}/metrics").first().value
        assert auc >= 0.75


def test_clusters_cover_every_customer(spark, base):
    clusters = models.user_time_clusters(spark, base, k=4)
    users = orders_now(spark, base).where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert clusters.count() == users
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_next_basket_beats_best_sellers(spark, base):
    recs = models.next_basket_recommendation(spark, base, k=10)
    current = orders_now(spark, base)
    truth = (read_table(spark, base, "order_products_train").join(current.select("order_id", "user_id"), "order_id")
             .select("user_id", "product_id").distinct())
    users = truth.select("user_id").distinct()
    ours = recs.join(users, "user_id", "left_semi")
    hits = ours.join(truth, ["user_id", "product_id"]).count() / max(ours.count(), 1)
    top = [r.product_id for r in read_table(spark, base, "order_products_prior").groupBy("product_id").count()
           .orderBy(F.desc("count")).limit(10).collect()]
    base_hits = truth.where(F.col("product_id").isin(top)).count() / (users.count() * 10)
    assert hits > base_hits
