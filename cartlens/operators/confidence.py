"""How sure a share is when one customer's purchases resemble each other.

Lines of one customer aren't independent, so customers are drawn anew, each with all of
their lines (a cluster bootstrap). Drawing each customer a Poisson number of times does
this in one pass over any number of tasks, as no draw needs to know the others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import is_morning

# Functions of this module travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS = 2000
SEED = 11
#: Customers whose draws are held at a time.
BATCH = 2000


def customer_departments(lines: DataFrame, products: DataFrame, departments: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id, cells``: each customer's lines by department, all of them and those bought in the morning."""
    known = products.join(departments.select("department_id"), "department_id", "left_semi").select("product_id", "department_id")
    orders = current.where(F.col("user_id").isNotNull()).select("order_id", "user_id", is_morning().cast("int").alias("morning"))
    return (lines.select("order_id", "product_id").join(known, "product_id")
            .groupBy("order_id", "department_id").agg(F.count(F.lit(1)).alias("n")).join(orders, "order_id")
            .groupBy("user_id", "department_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("morning")).alias("morning"))
            .groupBy("user_id").agg(F.collect_list(F.struct("department_id", "n", "morning")).alias("cells")))


def _drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each department in each draw, over the customers of a task."""
    total: dict[int, np.ndarray] = {}
    for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
        users, cells = batch["user_id"].to_pylist(), batch["cells"].to_pylist()
        times = np.stack([np.random.default_rng([SEED, u & (1 << 64) - 1]).poisson(1, DRAWS) for u in users]).astype(float)
        held: dict[int, np.ndarray] = {}
        for k, row in enumerate(cells):
            for cell in row:
                held.setdefault(cell["department_id"], np.zeros((2, len(users))))[:, k] = cell["n"], cell["morning"]
        for department, counts in held.items():
            total[department] = total.get(department, 0) + counts @ times
    for department, (n, morning) in total.items():
        yield pa.RecordBatch.from_pydict({"department_id": np.full(DRAWS, department), "draw": np.arange(DRAWS), "n": n, "morning": morning})


def department_morning_confidence(customers: DataFrame, departments: DataFrame) -> DataFrame:
    """``n_lines, n_users, morning_share, share_low, share_high`` per department.

    The last two bound the share in 95 % of the draws; those without lines of a department
    don't count for it. ``customers`` is what ``customer_departments`` returns. It is read
    twice, so it should be stored. The same customers give the same draws.
    """
    found = customers.select("user_id", F.inline("cells")).groupBy("department_id").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_users"), (F.sum("morning") / F.sum("n")).alias("morning_share"))
    draws = (customers.mapInArrow(_drawn, "department_id long, draw long, n double, morning double")
             .groupBy("department_id", "draw").agg(F.try_divide(F.sum("morning"), F.sum("n")).alias("share"))
             .groupBy("department_id").agg(F.percentile("share", F.array(F.lit(0.025), F.lit(0.975))).alias("limits")))
    return (found.join(draws, "department_id").join(departments.select("department_id", "department"), "department_id")
            .select("department_id", "department", "n_lines", "n_users", "morning_share",
                    F.col("limits")[0].alias("share_low"), F.col("limits")[1].alias("share_high")))
