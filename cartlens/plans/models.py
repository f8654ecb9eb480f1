"""Model jobs: reorder scoring, recommendations and shopping-time clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import mining as M
from cartlens.operators import prediction as PR
from cartlens.operators import recommendation as R
from cartlens.operators.products import top_products
from cartlens.plans.common import orders_now
from cartlens.session import scratch_dir
from cartlens.sources.tables import read_table


def reorder_prediction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each train line's product with the probability that the customer reorders it.

    The model sees prior orders and prior lines only; the train lines' own
    ``reordered`` flags are used solely to evaluate it. The scores are written to
    ``out_dir/scores`` and the area under the ROC curve to ``out_dir/metrics``; the
    returned DataFrame reads the written scores, so scoring runs once.
    """
    out_dir = out_dir or scratch_dir(spark, "reorder_prediction")
    prior = read_table(spark, base_dir, "order_products_prior")
    train = read_table(spark, base_dir, "order_products_train")
    current = orders_now(spark, base_dir, "user_id", "order_number")
    # Training and scoring start from one row per customer and product, which is stored once.
    path = scratch_dir(spark, "purchases")
    PR.purchases(prior, current).write.parquet(path)
    bought, products = spark.read.parquet(path), PR.product_features(prior)
    # The fit passes over the examples several times (scaling, then each iteration).
    examples = PR.training_examples(bought, products).persist()
    try:
        model = PR.fit_reorder_model(examples)
    finally:
        examples.unpersist()
    PR.score_reorders(model, PR.scoring_rows(bought, products, train, current)) \
        .write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    auc = PR.reorder_auc(scored, PR.train_labels(train))
    spark.createDataFrame([("area_under_roc", float(auc))], "metric string, value double") \
        .write.mode("overwrite").json(f"{out_dir}/metrics")
    return scored


def user_time_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group customers into ``k`` clusters by their weekday and hour-of-day ordering profile."""
    return PR.cluster_customers(PR.shopping_time_profile(orders_now(spark, base_dir, "user_id", "order_dow", "order_hour_of_day")), k, seed)


def _write_hits(spark: SparkSession, path: str, recommended: DataFrame, best_sellers: DataFrame, train: DataFrame,
                current: DataFrame) -> None:
    """Write how many products of each list the customers' train orders hold."""
    found = [("recommended", R.hits(recommended, train, current)), ("best sellers", R.hits(best_sellers, train, current))]
    spark.createDataFrame(found, "list string, hits long").write.mode("overwrite").json(path)


def next_basket_recommendation(spark: SparkSession, base_dir: str, k: int = 10,
                               min_support: float = 0.01, min_confidence: float = 0.3, out_dir: str | None = None) -> DataFrame:
    """Each customer's ``k`` most likely next products, from their prior history and mined rules.

    ``out_dir/hits`` says how many of them the customers' train orders hold, beside the
    hits of the ``k`` best sellers.
    """
    out_dir = out_dir or scratch_dir(spark, "next_basket_result")
    prior = read_table(spark, base_dir, "order_products_prior")
    path = scratch_dir(spark, "next_basket")
    M.order_baskets(prior).write.parquet(f"{path}/baskets")
    M.association_rules(M.fit_fpgrowth(spark.read.parquet(f"{path}/baskets"), min_support, min_confidence)).write.parquet(f"{path}/rules")
    current = orders_now(spark, base_dir, "user_id", "order_number")
    PR.purchases(prior, current).write.parquet(f"{path}/purchases")
    bought = spark.read.parquet(f"{path}/purchases")
    (PR.next_basket_candidates(bought, spark.read.parquet(f"{path}/rules"), k)
     .write.mode("overwrite").parquet(f"{out_dir}/recommended"))
    recommended, train = spark.read.parquet(f"{out_dir}/recommended"), read_table(spark, base_dir, "order_products_train")
    best = [r.product_id for r in top_products(prior.where("product_id is not null"), k).collect()]
    same_for_all = bought.select("user_id").distinct().withColumn("product_id", F.explode(F.array(*map(F.lit, best))))
    _write_hits(spark, f"{out_dir}/hits", recommended, same_for_all, train, current)
    return recommended


def new_product_recommendation(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Each customer's ``k`` most promising products among those they never bought.

    The factors are learned from prior lines only. ``out_dir/hits`` says how many of the
    recommended products the customers' train orders hold, beside the hits of a list of
    best sellers outside each customer's history.
    """
    out_dir = out_dir or scratch_dir(spark, "new_products")
    path = scratch_dir(spark, "new_products_input")
    products = read_table(spark, base_dir, "products").select("product_id")
    current = orders_now(spark, base_dir, "user_id")
    R.customer_history(read_table(spark, base_dir, "order_products_prior"), current, products).write.parquet(f"{path}/history")
    history = spark.read.parquet(f"{path}/history")
    R.numbered_products(history, products).write.parquet(f"{path}/catalogue")
    catalogue = spark.read.parquet(f"{path}/catalogue")
    (history.join(R.numbered_customers(history), "user_id").join(catalogue, "product_id")
     .select("user_id", "customer", "product", "n_orders").write.parquet(f"{path}/ratings"))
    ratings = spark.read.parquet(f"{path}/ratings")
    R.recommend_new(R.fit_factors(ratings), ratings, catalogue, k).write.mode("overwrite").parquet(f"{out_dir}/recommended")
    recommended, train = spark.read.parquet(f"{out_dir}/recommended"), read_table(spark, base_dir, "order_products_train")
    _write_hits(spark, f"{out_dir}/hits", recommended, R.best_sellers_outside(ratings, catalogue, k), train, current)
    return recommended
