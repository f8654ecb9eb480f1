"""Recommendations of products that a customer never bought."""

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import recommendation as R
from cartlens.plans.common import orders_now
from cartlens.plans.models import new_product_recommendation
from cartlens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ten_new_products_for_every_customer(spark, data_root, scratch, scale):
    base = os.path.join(data_root, scale)
    found = new_product_recommendation(spark, base, out_dir=scratch).toPandas()
    current, products = orders_now(spark, base, "user_id"), read_table(spark, base, "products")
    history = R.customer_history(read_table(spark, base, "order_products_prior"), current, products).toPandas()
    assert set(found.user_id) == set(history.user_id)
    assert (found.groupby("user_id")["rank"].apply(lambda r: sorted(r) == list(range(1, 11)))).all()
    assert not found.duplicated(["user_id", "product_id"]).any()
    assert found.merge(history, on=["user_id", "product_id"]).empty
    assert set(found.product_id) <= {r[0] for r in products.select("product_id").collect()}
    ordered = found.sort_values(["user_id", "rank"])
    assert (ordered.groupby("user_id").score.diff().dropna() <= 0).all()
    hits = {r["list"]: r.hits for r in spark.read.json(f"{scratch}/hits").collect()}
    if scale == "sf0.01":
        assert hits["recommended"] >= 0.8 * hits["best sellers"] > 0


def test_customers_of_like_taste_get_each_others_products(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 7)  # several blocks of products
    monkeypatch.setattr(R, "CUSTOMERS", 3)  # several groups of customers in a batch
    monkeypatch.setattr(R, "POPULARITY", 0.0)
    rows = [(u, p) for u in range(60) for p in range(10) if (u + p) % 5]  # two tastes, each missing some products
    rows = [(10 ** 12 + u, p + 10 * (u % 2)) for u, p in rows]
    history = spark.createDataFrame(rows, "user_id long, product_id long").withColumn("n_orders", F.lit(5))
    catalogue = R.numbered_products(history, spark.range(20).toDF("product_id")).persist()
    ratings = history.join(R.numbered_customers(history), "user_id").join(catalogue, "product_id").persist()
    assert sorted(r[0] for r in ratings.select("customer").distinct().collect()) == list(range(60))
    found = R.recommend_new(R.fit_factors(ratings, rank=4), ratings, catalogue, 2).collect()
    assert len(found) == 120 and all(r.product_id // 10 == r.user_id % 2 for r in found)


def test_best_sellers_skip_what_the_customer_has(spark):
    history = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (1, 6), (2, 6), (3, 7)], "user_id long, product_id long")
    catalogue = R.numbered_products(history, spark.createDataFrame([(p,) for p in (5, 6, 7, 8)], "product_id long"))
    found = R.best_sellers_outside(history.join(catalogue, "product_id"), catalogue, 1)
    assert {tuple(r) for r in found.collect()} == {(1, 7), (2, 7), (3, 6)}


def test_only_the_best_groups_of_products_are_searched(spark, monkeypatch):
    widths, search = [], R.np.argpartition
    ratings = spark.range(40).selectExpr("id AS user_id", "cast(id AS int) AS customer", "cast(id % 8 AS int) AS product", "5 AS n_orders").persist()
    catalogue = spark.range(1000).selectExpr("id AS product_id", "cast(id AS int) AS product", "100000 - 100 * id AS n_customers").persist()
    model, run = R.fit_factors(ratings, rank=2), []
    monkeypatch.setattr(R.np, "argpartition", lambda a, *rest, **named: widths.append(a.shape[1]) or search(a, *rest, **named))
    monkeypatch.setattr(type(ratings), "mapInPandas", lambda self, work, schema: run.extend(work([self.toPandas()])) or self)
    R.recommend_new(model, ratings, catalogue, 3)
    assert widths == [32, 3 * R.GROUP]
    found = R.pd.concat(run)
    # popularity outweighs the factors, so the lowest numbers outside the history come first
    assert found[found.user_id == 39].product_id.tolist() == [0, 1, 2] and found[found.user_id == 0].product_id.tolist() == [1, 2, 3]
