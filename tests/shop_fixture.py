"""A hand-sized shop, made up for the tests, covering boundary hours, NULLs, ties,
repeated products, an order without lines, a customer without gaps and a line
without an order."""

import datetime as dt

from cartlens.sources.tables import DEPARTMENTS, LINES, ORDERS, PRODUCTS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order
_ORDERS = [
    (1, 1, "prior", 1, 0, 9, None),
    (2, 1, "prior", 2, 6, 18, 7.0),
    (3, 1, "train", 3, 1, 17, 30.0),
    (4, 2, "prior", 1, 1, 16, None),
    (5, 2, "train", 2, 3, 23, 10.0),
    (6, 3, "prior", 1, 6, 8, None),
    (7, 3, "prior", 2, 0, None, 4.0),
    (8, 3, "train", 3, 0, 20, 5.0),
    (9, 3, "test", 4, 2, 12, 6.0),
    (10, 4, "test", 1, 5, 10, None),
]


def orders_rows():
    rows = [(o, u, s, n, d, h, g, T0 + dt.timedelta(hours=o)) for o, u, s, n, d, h, g in _ORDERS]
    # An earlier load of order 7 with another hour, landed late: the newer row must win.
    rows.append((7, 3, " Prior", 2, 0, 13, 4.0, T0 - dt.timedelta(days=3)))
    # An exact repeat of order 2's row.
    rows.append(rows[1])
    return rows


PRODUCTS_ROWS = [
    (10, "Lager", 1, 1), (11, 'Red Wine, Dry', 1, 1), (20, "Vanilla Ice Cream", 2, 2),
    (21, "Vanilla Ice cream", 2, 2), (30, "Banana", 3, 3), (31, "Lime", 3, 3),
    (40, '12" Leek, Trimmed', 3, 3),
]
DEPARTMENTS_ROWS = [(1, "alcohol"), (2, "frozen"), (3, "produce")]

PRIOR = [(1, 10), (1, 30), (1, 31), (2, 10), (2, 11), (2, 31), (4, 10), (4, 20), (4, 31),
         (6, 10), (6, 30), (7, 11), (7, 30), (7, 30)]
TRAIN = [(3, 10), (3, 31), (5, 11), (5, 21), (8, 10), (8, 20), (8, 31), (99, 30)]


def _lines(pairs):
    out, pos = [], {}
    for o, p in pairs:
        pos[o] = pos.get(o, 0) + 1
        out.append((o, p, pos[o], 1 if p in (10, 31) else 0))
    return out


def shop(spark):
    return {
        "basket_orders": spark.createDataFrame(orders_rows(), ORDERS),
        "products": spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
        "departments": spark.createDataFrame(DEPARTMENTS_ROWS, DEPARTMENTS),
        "order_products_prior": spark.createDataFrame(_lines(PRIOR), LINES),
        "order_products_train": spark.createDataFrame(_lines(TRAIN), LINES),
    }


def write_shop(spark, folder):
    """Write the shop as one Parquet file per table, the layout the jobs read."""
    for name, df in shop(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, "drinks"), (2, "freezer"), (3, "fruit")], "aisle_id bigint, aisle string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/aisles.parquet")
    return folder
