"""Limits of morning shares against drawing customers one by one, on orders made up for the test."""

import datetime as dt

import numpy as np
import pytest

from cartlens.operators import confidence
from cartlens.sources.tables import DEPARTMENTS, LINES, ORDERS, PRODUCTS

T0 = dt.datetime(2026, 3, 1)


def test_limits_are_those_of_drawing_whole_customers(spark):
    r = np.random.default_rng(1)
    orders, lines, counts = [], [], np.zeros((300, 2, 2))
    for user in range(300):
        likes_mornings = r.random()
        for k in range(r.integers(1, 6)):
            morning = r.random() < likes_mornings
            orders.append((10 * user + k, user, "prior", k + 1, 1, 10 if morning else 20, None, T0))
            for _ in range(r.integers(1, 8)):
                department = int(r.random() < 0.1)
                lines.append((10 * user + k, department, 1, 0))
                counts[user, department] += 1, morning
    orders.append((9999, None, "prior", 1, 1, 10, None, T0))
    lines += [(9999, 0, 1, 0), (5, 7, 1, 0), (5, None, 1, 0), (123456, 0, 1, 0)]  # no customer, no such product or order
    products = spark.createDataFrame([(0, "a", 1, 1), (1, "b", 1, 2), (7, "c", 1, 99)], PRODUCTS)
    departments = spark.createDataFrame([(1, "one"), (2, "two"), (3, "no lines")], DEPARTMENTS)
    customers = confidence.customer_departments(spark.createDataFrame(lines, LINES), products, departments, spark.createDataFrame(orders, ORDERS))
    found = {row.department_id: row for row in confidence.department_morning_confidence(customers, departments).collect()}
    drawn = counts[r.integers(0, 300, (20_000, 300))].sum(1)
    assert set(found) == {1, 2}
    for k, row in ((0, found[1]), (1, found[2])):
        n, morning = counts[:, k].sum(0)
        assert (row.n_lines, row.n_users) == (n, np.count_nonzero(counts[:, k, 0])) and row.morning_share == pytest.approx(morning / n)
        low, high = np.percentile(drawn[:, k, 1] / drawn[:, k, 0], [2.5, 97.5])
        assert abs(row.share_low - low) < (high - low) / 10 and abs(row.share_high - high) < (high - low) / 10
