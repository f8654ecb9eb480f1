"""Current orders: resolving the order landing log to one row per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import clean_eval_set

ORDER_COLUMNS = ("order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order", "loaded_at")


def current_orders(orders: DataFrame, clean_set: bool = False,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``order_id``: the landed row with the greatest ``loaded_at``.

    Corrections are loaded again with a newer ``loaded_at``; rows equal in
    ``order_id`` and ``loaded_at`` are exact copies. The maximum of a struct that
    leads with ``loaded_at`` picks the latest row deterministically and is computed
    as a partial aggregate before the shuffle on ``order_id``, so repeated loads
    collapse map-side. With ``clean_set`` the ``eval_set`` value is trimmed and
    lower-cased. ``columns`` names the order columns the caller needs; only those
    are read and carried through the aggregation (Spark cannot prune fields inside
    an aggregate, so this narrows the scan and the sort).
    """
    if columns is not None:
        orders = orders.select("order_id", "loaded_at", *[c for c in columns if c not in ("order_id", "loaded_at")])
    rest = [c for c in orders.columns if c not in ("order_id", "loaded_at")]
    if "eval_set" not in rest:  # fixed-width columns, which a hash aggregate can hold
        return orders.groupBy("order_id").agg(*[F.max_by(c, "loaded_at").alias(c) for c in rest],
                                              F.max("loaded_at").alias("loaded_at"))
    latest = (orders.groupBy("order_id")
              .agg(F.max(F.struct("loaded_at", *rest)).alias("_latest"))
              .select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in rest],
                      F.col("_latest.loaded_at").alias("loaded_at")))
    if clean_set and "eval_set" in rest:
        latest = latest.withColumn("eval_set", clean_eval_set("eval_set"))
    return latest


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new loads into a current-orders table; the latest load of each order wins.

    The merge is commutative, associative and idempotent, so reruns and any split of
    the loads into batches give the same table.
    """
    return current_orders(current.unionByName(updates.select(*current.columns)), clean_set=True)


def order_versions(orders: DataFrame) -> DataFrame:
    """Every loaded version of each order with the time in which it was current.

    ``valid_from`` is its ``loaded_at`` and ``valid_to`` that of the next version, null
    for the latest one. Copies count once. Loads in any order, or again, change nothing.
    """
    versions = orders.withColumn("eval_set", clean_eval_set("eval_set")).dropDuplicates(["order_id", "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    return versions.select("order_id", F.col("loaded_at").alias("valid_from"), following.alias("valid_to"),
                           *[c for c in ORDER_COLUMNS if c not in ("order_id", "loaded_at")])


def orders_as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The order table as it stood at a given time, from ``order_versions``: at most one row per order."""
    current = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(current).select(*[F.col("valid_from").alias(c) if c == "loaded_at" else F.col(c) for c in ORDER_COLUMNS])
