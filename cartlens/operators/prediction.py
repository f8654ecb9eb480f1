"""Learning from order history: reorder scoring, next-basket candidates, shopping-time clusters.

Features are per (customer, product) and per customer aggregates of prior lines,
built with joins and aggregations keyed by customer and product; the models are
Spark ML estimators fitted on the distributed feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import ratio
from cartlens.operators.mining import fired_rules
from cartlens.session import partitions_for

FEATURES = ["up_orders", "up_rate", "bought", "orders_since", "user_orders", "product_rate", "product_lines_log"]


def purchases(prior: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (customer, product) of the prior lines, which every feature comes from.

    ``up_orders`` and ``up_last`` are the number of orders with the product and the
    number of the latest one; ``before_orders`` and ``before_last`` are the same without
    the customer's last order. ``reordered`` is the flag of the last order's line.
    ``user_orders`` and ``user_last`` repeat the customer's order count and last order.
    What concerns whole orders is worked out on one row for each, with its products in it.
    Lines are dealt out by order before they are grouped. Few of them repeat, so a task that
    grouped them as they are read would hold nearly all lines of its file.
    One shuffle by customer serves both the window and the aggregation.
    """
    parts = partitions_for(prior.sparkSession, prior.count())
    orders = current.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_number")
    baskets = (prior.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "reordered").repartition(parts, "order_id")
               .groupBy("order_id", "product_id").agg(F.max("reordered").alias("reordered"))
               .groupBy("order_id").agg(F.collect_list(F.struct("product_id", "reordered")).alias("lines")))
    customer = Window.partitionBy("user_id")
    number, last = F.col("order_number"), F.col("user_last")
    return (baskets.join(orders, "order_id").repartition(parts, "user_id")
            .select("user_id", "order_number", "lines", F.max("order_number").over(customer).alias("user_last"),
                    F.count(F.lit(1)).over(customer).cast("int").alias("user_orders"))
            .select("user_id", "order_number", "user_last", "user_orders", F.inline("lines"))
            .groupBy("user_id", "product_id").agg(
                F.count(F.lit(1)).alias("up_orders"), F.max(number).alias("up_last"),
                F.count_if(number < last).alias("before_orders"),
                F.max(F.when(number < last, number)).alias("before_last"),
                F.max(F.when(number == last, F.col("reordered"))).alias("reordered"),
                F.first("user_orders").alias("user_orders"), F.first(last).alias("user_last")))


def product_features(prior: DataFrame) -> DataFrame:
    """Per product: prior reorder rate and log line volume."""
    return (prior.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        ratio(F.count_if(F.col("reordered") == 1), F.count("reordered")).alias("product_rate"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("product_lines_log")))


def _features(pairs: DataFrame, products: DataFrame, orders: str, last: str, user_orders: Column, keep: list[str]) -> DataFrame:
    """Feature columns beside ``keep``, from the columns that count and date a customer's purchases of a product."""
    bought, total = F.coalesce(F.col(orders), F.lit(0)).cast("double"), F.coalesce(user_orders, F.lit(0)).cast("double")
    return pairs.join(products, "product_id", "left").select(
        *keep,
        bought.alias("up_orders"),
        F.coalesce(ratio(bought, total), F.lit(0.0)).alias("up_rate"),
        F.when(bought > 0, 1.0).otherwise(0.0).alias("bought"),
        F.coalesce((F.col("order_number") - F.col(last)).cast("double"), F.lit(0.0)).alias("orders_since"),
        total.alias("user_orders"),
        F.coalesce("product_rate", F.lit(0.0)).alias("product_rate"),
        F.coalesce("product_lines_log", F.lit(0.0)).alias("product_lines_log"))


def training_examples(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Labelled examples from prior data only.

    ``bought`` comes from ``purchases`` and ``products`` from ``product_features``. For
    every customer the last prior order with lines is the target; features come from
    that customer's earlier prior orders, and the label is the target line's own
    ``reordered`` flag.
    """
    target = (bought.where((F.col("up_last") == F.col("user_last")) & F.col("reordered").isNotNull())
              .withColumn("order_number", F.col("user_last")).withColumn("label", F.col("reordered").cast("double")))
    return _features(target, products, "before_orders", "before_last", F.col("user_orders") - 1, ["label"])


def scoring_rows(bought: DataFrame, products: DataFrame, train: DataFrame, current: DataFrame) -> DataFrame:
    """Features for the distinct (order, product) pairs of the train lines, from all prior history."""
    customers = bought.groupBy("user_id").agg(F.first("user_orders").alias("user_orders"))
    pairs = (train.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
             .join(current.select("order_id", "user_id", "order_number"), "order_id")
             .join(bought.select("user_id", "product_id", "up_orders", "up_last"), ["user_id", "product_id"], "left")
             .join(customers, "user_id", "left"))
    return _features(pairs, products, "up_orders", "up_last", F.col("user_orders"), ["order_id", "product_id"])


def fit_reorder_model(examples: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, lr]).fit(examples)


def score_reorders(model, rows: DataFrame) -> DataFrame:
    """``order_id, product_id, p_reorder`` with ``p_reorder`` the probability of a reorder."""
    return (model.transform(rows)
            .select("order_id", "product_id",
                    vector_to_array("probability")[1].alias("p_reorder")))


def train_labels(train: DataFrame) -> DataFrame:
    """Per (order, product) of the train lines: 1 if any line is a reorder, 0 if all known are not."""
    return (train.where(F.col("product_id").isNotNull() & F.col("reordered").isNotNull())
            .groupBy("order_id", "product_id")
            .agg(F.max(F.when(F.col("reordered") == 1, 1.0).otherwise(0.0)).alias("label")))


def reorder_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_reorder`` against the train labels."""
    joined = scored.join(labels, ["order_id", "product_id"])
    return BinaryClassificationEvaluator(rawPredictionCol="p_reorder", labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)


def shopping_time_profile(current: DataFrame) -> DataFrame:
    """Per customer: order count and the share of orders on each weekday and in each
    four-hour block of the day (orders with a missing or stray day or hour add to
    the count only)."""
    dow = [F.avg(F.when(F.col("order_dow") == d, 1.0).otherwise(0.0)).alias(f"dow_{d}") for d in range(7)]
    blocks = [F.avg(F.when(F.floor(F.col("order_hour_of_day") / 4) == b, 1.0).otherwise(0.0)).alias(f"hours_{b}")
              for b in range(6)]
    return (current.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), *dow, *blocks))


def cluster_customers(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``user_id, cluster, n_orders`` from k-means over the weekday/hour profile."""
    cols = [c for c in profile.columns if c.startswith(("dow_", "hours_"))]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(profile)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select("user_id", F.col("cluster").cast("int"), "n_orders")


def next_basket_candidates(bought: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, product_id, score``: the ``k`` most likely products of each
    customer's next order, from what ``purchases`` returns. It is read several times and should be stored.

    A product's score is the share of the customer's prior orders that held it,
    weighted up when it was in the latest one; products that mined rules suggest
    from the latest basket add the confidence of the
    strongest rule that fired. Candidates per customer are
    bounded by the products they bought plus the rule consequents.
    """
    in_last = F.col("up_last") == F.col("user_last")
    history = bought.select("user_id", "product_id",
                            (ratio("up_orders", "user_orders") * F.when(in_last, 1.5).otherwise(1.0)).alias("score"))
    latest = bought.where(in_last).groupBy("user_id").agg(F.collect_set("product_id").alias("items"))
    suggested = (fired_rules(latest.withColumnRenamed("user_id", "order_id"), rules)
                 .where(~F.array_contains("items", F.col("consequent")))
                 .groupBy(F.col("order_id").alias("user_id"), F.col("consequent").alias("product_id"))
                 .agg(F.max("confidence").alias("score")))
    scored = (history.unionByName(suggested).groupBy("user_id", "product_id")
              .agg(F.sum("score").alias("score")))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "product_id", "score"))
