"""Products that customers never bought but may like, from what all customers buy.

Customers and products get factors by alternating least squares on how many orders of
a customer held a product. The score of a product is the product of both factors plus
a share of its popularity, which carries customers with a short history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the share of customers who bought a product weighs beside the learned factors.
POPULARITY = 2.0
#: Products whose factors are shared with the tasks at a time.
BLOCK = 100_000
#: Customers that are scored at a time.
CUSTOMERS = 256
#: Products of which only the best one is looked at first.
GROUP = 32


def customer_history(prior: DataFrame, current: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id, product_id, n_orders``: how many current orders of a customer held each catalogue product."""
    orders = current.where("user_id is not null").select("order_id", "user_id")
    return (prior.select("order_id", "product_id").distinct().join(products, "product_id", "left_semi")
            .join(orders, "order_id").groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_orders")))


def numbered_customers(history: DataFrame, parts: int = 1024) -> DataFrame:
    """``user_id, customer``: customers numbered from 0 without gaps, as the factor model needs 32-bit ids.

    They are numbered within parts by hash, each of which starts where the one before ends.
    """
    rows = history.select("user_id").distinct().withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    starts = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("user_id")) - 1
    return rows.join(starts, "part").select("user_id", (place + F.col("start")).cast("int").alias("customer"))


def numbered_products(history: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, product, n_customers``: catalogue products numbered from 0 by how many customers bought them."""
    held = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_customers"))
    counted = (products.select("product_id").distinct().join(held, "product_id", "left")
               .select("product_id", F.coalesce("n_customers", F.lit(0)).alias("n_customers")))
    place = F.row_number().over(Window.orderBy(F.desc("n_customers"), "product_id")) - 1  # over the catalogue
    return counted.select("product_id", place.alias("product"), "n_customers")


def fit_factors(ratings: DataFrame, rank: int = 8, seed: int = 7) -> ALSModel:
    """Factors from ``customer, product, n_orders``."""
    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    return ALS(rank=rank, maxIter=8, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=seed, checkpointInterval=4,
               numUserBlocks=blocks, numItemBlocks=blocks, userCol="customer", itemCol="product", ratingCol="n_orders").fit(ratings)


def recommend_new(model: ALSModel, ratings: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, product_id, score``: each customer's ``k`` best products outside their history.

    ``ratings`` has the numbers of ``numbered_customers`` and ``numbered_products``, and
    ``catalogue`` is what the latter returns. Every customer is scored against every
    product, in blocks. Only the catalogue, which doesn't grow with the orders, reaches
    the driver. A customer who bought nearly all of it gets fewer rows.
    """
    context = ratings.sparkSession.sparkContext
    goods = catalogue.orderBy("product").toPandas()
    table = np.zeros((len(goods), model.rank + 1), np.float32)
    learned = model.itemFactors.toPandas()
    table[learned["id"], :-1] = np.stack(learned["features"])
    table[:, -1] = POPULARITY * goods["n_customers"] / max(model.userFactors.count(), 1)
    blocks = []
    for start in range(0, len(goods), BLOCK):
        held, ids = table[start:start + BLOCK], goods["product_id"].to_numpy()[start:start + BLOCK]
        size, spare = len(ids), -len(ids) % GROUP
        held = np.pad(held, ((0, spare), (0, 0)))  # what fills up the last group never wins
        held[size:, -1] = -np.inf
        blocks.append((start, start + size, context.broadcast((held, np.pad(ids, (0, spare))))))

    def highest(score: np.ndarray) -> np.ndarray:
        """The columns of each row's ``k`` highest scores. They lie in the ``k`` groups with the highest maxima."""
        n_groups = score.shape[1] // GROUP
        maxima = score.reshape(len(score), GROUP, n_groups).max(axis=1)
        groups = np.argpartition(maxima, -min(k, n_groups), axis=1)[:, -k:]
        columns = (groups[:, None, :] + n_groups * np.arange(GROUP)[:, None]).reshape(len(score), -1)
        near = np.take_along_axis(score, columns, 1)
        return np.take_along_axis(columns, np.argpartition(near, -min(k, near.shape[1]), axis=1)[:, -k:], 1)

    def best(part: pd.DataFrame) -> pd.DataFrame:
        factors = np.hstack([np.stack(part["features"]), np.ones((len(part), 1))]).astype(np.float32)
        row, bought = np.repeat(np.arange(len(part)), part["bought"].map(len)), np.concatenate(part["bought"].to_numpy())
        found, scores = [], []
        for start, end, block in blocks:
            held, ids = block.value
            score, here = factors @ held.T, (bought >= start) & (bought < end)
            score[row[here], bought[here] - start] = -np.inf
            top = highest(score)
            found.append(ids[top])
            scores.append(np.take_along_axis(score, top, 1))
        ids, score = np.hstack(found), np.hstack(scores)
        order = np.lexsort((ids, -score))[:, :k]
        ids, score = np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)
        rows = pd.DataFrame({"user_id": np.repeat(part["user_id"].to_numpy(), order.shape[1]),
                             "rank": np.tile(np.arange(1, order.shape[1] + 1, dtype=np.int32), len(part)),
                             "product_id": ids.ravel(), "score": score.ravel().astype(float)})
        return rows[np.isfinite(rows["score"])]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CUSTOMERS):
                yield best(batch.iloc[start:start + CUSTOMERS])

    customers = ratings.groupBy("user_id", "customer").agg(F.collect_list("product").alias("bought"))
    return (customers.join(model.userFactors.withColumnRenamed("id", "customer"), "customer")
            .select("user_id", "bought", "features")
            .mapInPandas(work, "user_id long, rank int, product_id long, score double"))


def best_sellers_outside(ratings: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, product_id``: the ``k`` products outside each customer's history that most customers bought.

    Products are numbered by popularity, so these are the lowest numbers that are
    missing from the customer's own.
    """
    bought = ratings.groupBy("user_id").agg(F.collect_list("product").alias("bought"))
    first = F.slice(F.array_except(F.sequence(F.lit(0), F.size("bought") + k), "bought"), 1, k)
    return bought.select("user_id", F.explode(first).alias("product")).join(catalogue, "product").select("user_id", "product_id")


def hits(recommended: DataFrame, later: DataFrame, current: DataFrame) -> int:
    """How many recommended products the customers' ``later`` lines hold, each counted once."""
    bought = (later.join(current.select("order_id", "user_id"), "order_id").select("user_id", "product_id"))
    return recommended.join(bought, ["user_id", "product_id"], "left_semi").count()
