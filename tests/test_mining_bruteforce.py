"""Mining results against brute-force enumeration on small random baskets."""

import itertools
import math
import random

import pytest


def random_baskets(seed, n=60, universe=8):
    rng = random.Random(seed)
    out = []
    for order_id in range(n):
        size = rng.randint(1, 5)
        # a popular item on most baskets, like the shop's best seller
        items = {1} if rng.random() < 0.7 else set()
        items |= {rng.randint(1, universe) for _ in range(size)}
        out.append((order_id, sorted(items)))
    return out


def brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    universe = sorted({i for _, b in baskets for i in b})
    found = {}
    for k in range(1, len(universe) + 1):
        any_k = False
        for combo in itertools.combinations(universe, k):
            freq = sum(1 for _, b in baskets if set(combo) <= set(b))
            if freq >= need:
                found[combo] = freq
                any_k = True
        if not any_k:
            break
    return found


def test_suggestions_score_by_the_rules_that_fired(spark):
    from cartlens.operators.prediction import next_basket_candidates, purchases
    prior = spark.createDataFrame([(1, 10, 1, 0), (1, 11, 2, 0)], "order_id long, product_id long, add_to_cart_order int, reordered int")
    current = spark.createDataFrame([(1, 5, 1)], "order_id long, user_id long, order_number int")
    rules = spark.createDataFrame([([10], 20, 0.4), ([10, 12], 20, 0.9), ([10], 11, 0.8)],
                                  "antecedent array<long>, consequent long, confidence double")
    found = {r.product_id: r.score for r in next_basket_candidates(purchases(prior, current), rules).collect()}
    assert found == {10: 1.5, 11: 1.5, 20: 0.4}
