"""Approximate measures from mergeable sketches with bounded memory.

Each sketch is built per partition and merged, so the result does not depend on
row order or partitioning beyond the sketch's stated error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated count of distinct non-null values from an HLL sketch.

    With ``lg_config_k = 14`` (16,384 registers) the relative standard error is
    about 0.8%, so a 5% bound is more than six standard errors.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k))
                  .cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], k: int = 4000) -> DataFrame:
    """``q, value``: quantiles of an integer column from one KLL sketch.

    A KLL sketch with ``k = 4000`` keeps the rank error below about 0.1%.
    """
    sketch = df.agg(F.kll_sketch_agg_bigint(F.col(column).cast("bigint"), k).alias("s"))
    return sketch.select(F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"),
                 F.kll_sketch_get_quantile_bigint("s", F.lit(float(q))).cast("double").alias("value"))
        for q in qs])).alias("r")).select("r.q", "r.value")


def heavy_hitters(df: DataFrame, column: str, min_share: float, candidate_share: float) -> DataFrame:
    """``column, n_estimate``: values holding at least ``min_share`` of the non-null rows.

    Candidates come from Spark's frequent-items sketch (bounded counters per
    partition, no false negatives above ``candidate_share``). There are at most
    ``1 / candidate_share`` of them, so they are broadcast to count their rows, and
    all others together, exactly in one more pass.
    """
    kept = df.where(F.col(column).isNotNull()).select(column)
    candidates = (kept.freqItems([column], candidate_share)
                  .select(F.explode(f"{column}_freqItems").alias("_candidate")))
    counted = (kept.join(F.broadcast(candidates), F.col(column) == F.col("_candidate"), "left")
               .groupBy("_candidate").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy())))  # one row per candidate
    return (counted.where(F.col("_candidate").isNotNull() & (F.col("_n") >= min_share * F.col("_total")))
            .select(F.col("_candidate").alias(column), F.col("_n").cast("double").alias("n_estimate")))
