"""Sequences of aisles against counting every one, on orders made up for the test."""

import datetime as dt
import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from cartlens.operators.sequences import aisle_visits, frequent_sequences
from cartlens.sources.tables import LINES, ORDERS, PRODUCTS

T0 = dt.datetime(2026, 3, 1)


def test_every_frequent_sequence_is_found(spark, scratch):
    r = random.Random(1)
    orders, lines, held = [], [], defaultdict(list)
    for user in range(30):
        for k in range(r.randint(1, 7)):
            aisles = r.choices([1, 2, 3, None, 99], [5, 3, 1, 1, 1], k=r.randint(0, 3))  # null and unknown aisles add nothing
            orders.append((100 * user + k, user, "prior", k + 1, 1, 10, None, T0))
            lines += [(100 * user + k, 10 * a if a else None, 1, 0) for a in aisles for _ in range(r.randint(1, 2))]
            held[user].append({a for a in aisles if a and a < 99})
    held = {user: kept for user, visits in held.items() if (kept := [v for v in visits if v])}
    customers = defaultdict(set)
    for user, visits in held.items():
        for start in range(len(visits)):
            for stop in range(start + 1, len(visits) + 1):
                for sequence in product(*visits[start:stop]):
                    customers[sequence].add(user)
    products = spark.createDataFrame([(10 * a, "x", a, 1) for a in (1, 2, 3)] + [(40, "y", None, 1)], PRODUCTS)
    orders.append((9999, None, "prior", 1, 1, 10, None, T0))
    visits = aisle_visits(spark.createDataFrame([*lines, (9999, 10, 1, 0)], LINES), products, spark.createDataFrame(orders, ORDERS))
    found = {tuple(row.aisle_ids): row.n_customers for row in frequent_sequences(visits, 0.1, scratch).collect()}
    assert found == {s: len(users) for s, users in customers.items() if 10 * len(users) >= len(held)}
    assert max(map(len, found)) > 3
    written = sum(pq.read_metadata(file).num_rows for file in Path(scratch).rglob("*.parquet"))
    assert written == len(held) + len(found)  # customers and results, not every place where a sequence occurs
