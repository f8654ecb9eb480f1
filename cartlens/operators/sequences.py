"""Which aisles customers buy from in successive orders."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Visits of which a task extends the sequences at a time.
SLICE_VISITS = 20_000


def aisle_visits(lines: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id, place, aisle_id``: the aisles of each customer's first, second, ... order that has any."""
    aisles = products.where(F.col("aisle_id").isNotNull()).select("product_id", "aisle_id")
    orders = current.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "order_number")
    held = lines.select("order_id", "product_id").join(aisles, "product_id").select("order_id", "aisle_id").distinct()
    place = F.dense_rank().over(Window.partitionBy("user_id").orderBy("order_number", "order_id"))
    return held.join(orders, "order_id").select("user_id", place.alias("place"), "aisle_id")


def customer_visits(visits: DataFrame) -> DataFrame:
    """``visits``: one row per customer, with their places and aisles in order."""
    return visits.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("place", "aisle_id"))).alias("visits")).select("visits")


def next_steps(frequent: list[tuple[int, ...]], aisles: np.ndarray) -> np.ndarray:
    """For each sequence (row) and aisle (column) the number of the longer sequence that they make, or -1.

    A longer sequence counts only if its end is frequent too, as it is no more common than its parts.
    """
    by_start: dict[tuple[int, ...], list[int]] = {}
    for sequence in frequent:
        by_start.setdefault(sequence[:-1], []).append(sequence[-1])
    steps, n = np.full((len(frequent), len(aisles)), -1, np.int32), 0
    for row, sequence in enumerate(frequent):
        on = np.searchsorted(aisles, by_start.get(sequence[1:], []))
        steps[row, on] = np.arange(n, n + len(on))
        n += len(on)
    return steps


def _slices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Customers, places and aisles of whole customers, about ``SLICE_VISITS`` rows at a time."""
    ends = np.asarray(column.offsets)
    place, aisle = (column.values.field(k).to_numpy() for k in (0, 1))
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_VISITS, "right")) - 1)
        here = slice(ends[first], ends[last])
        yield np.repeat(np.arange(last - first), np.diff(ends[first:last + 1])), place[here], aisle[here]
        first = last


def _customers(user: np.ndarray, place: np.ndarray, aisle: np.ndarray, aisles: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """How many of these customers have each of the sequences that the last of ``steps`` makes."""
    order = np.cumsum(np.diff(user, prepend=-1).astype(bool) | np.diff(place, prepend=-1).astype(bool)) - 1
    customer = user[np.flatnonzero(np.diff(order, prepend=-1))]
    column = np.minimum(np.searchsorted(aisles, aisle), len(aisles) - 1)
    known = aisles[column] == aisle
    order, column = order[known], column[known]
    first = np.searchsorted(order, np.arange(len(customer) + 1))
    at, sequence = order, column
    for step in steps:
        on = np.append(customer[1:] == customer[:-1], False)[at]
        at, sequence = at[on] + 1, sequence[on]
        size = first[at + 1] - first[at]
        visit = np.repeat(first[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        longer = step[np.repeat(sequence, size), column[visit]]
        held = longer >= 0
        at, sequence = np.repeat(at, size)[held], longer[held]
    n = int(steps[-1].max()) + 1
    return np.bincount(np.unique(customer[at] * n + sequence) % n, minlength=n)


def _counted(held: DataFrame, aisles: np.ndarray, steps: list[np.ndarray], sequences: list[tuple[int, ...]]) -> DataFrame:
    """``aisle_ids, n_customers`` of the ``sequences``, which the last of ``steps`` numbers."""
    shared = held.sparkSession.sparkContext.broadcast((aisles, steps, sequences))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aisles, steps, sequences = shared.value
        total = np.zeros(len(sequences), np.int64)
        for batch in batches:
            for user, place, aisle in _slices(batch["visits"]):
                total += _customers(user, place, aisle, aisles, steps)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([sequences[k] for k in met], pa.list_(pa.int64())), pa.array(total[met])], names=["aisle_ids", "n_customers"])

    return held.mapInArrow(count, "aisle_ids array<long>, n_customers long").groupBy("aisle_ids").agg(F.sum("n_customers").alias("n_customers"))


def frequent_sequences(visits: DataFrame, min_support: float, path: str) -> DataFrame:
    """``aisle_ids, n_customers``: sequences that at least this share of the customers has, order after order.

    Sequences grow by one aisle at a time. Only frequent ones go on, and all tasks share
    them; their number depends on ``min_support``, not on how many customers there are.
    Each length is one pass over the customers' visits, which are written once below ``path``.
    """
    spark = visits.sparkSession
    customer_visits(visits).write.parquet(f"{path}/visits")
    held = spark.read.parquet(f"{path}/visits")
    least = max(1, int(-(-Fraction(str(min_support)) * held.count() // 1)))  # as written, so 0.1 is exactly a tenth
    counted = (held.select(F.explode(F.array_distinct("visits.aisle_id")).alias("_aisle")).groupBy("_aisle").agg(F.count(F.lit(1)).alias("n_customers"))
               .select(F.array("_aisle").alias("aisle_ids"), "n_customers"))
    found, steps, aisles = [], [], None
    while True:
        counted.where(F.col("n_customers") >= least).write.parquet(f"{path}/{len(found)}")
        found.append(spark.read.parquet(f"{path}/{len(found)}"))
        frequent = sorted(map(tuple, found[-1].select("aisle_ids").toArrow()["aisle_ids"].to_pylist()))
        if aisles is None:
            aisles = np.array([a for a, in frequent], np.int64)
        if steps:  # number the sequences anew, without those that are rare
            number = {s: k for k, s in enumerate(frequent)}
            steps[-1] = np.array([*(number.get(s, -1) for s in longer), -1], np.int32)[steps[-1]]
        step = next_steps(frequent, aisles)
        longer = [(*frequent[row], int(aisles[column])) for row, column in zip(*np.nonzero(step >= 0))]
        if not longer:
            return reduce(DataFrame.unionByName, found)
        steps.append(step)
        counted = _counted(held, aisles, steps, longer)
