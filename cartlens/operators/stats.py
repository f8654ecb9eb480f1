"""Statistics over aggregated measures: histograms, correlation and chi-square tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.stats import chi2_p_value


def equal_width_histogram(values: DataFrame, column: str, bins: int,
                          below: float | None = None) -> DataFrame:
    """``bin, bin_lo, bin_hi, n_users``: an equal-width histogram of a numeric column.

    NULLs are dropped (and values not below ``below`` when it is set). The range is a
    scalar subquery over the same values, whose shuffle Spark reuses; equal ends are
    widened by 0.5 each way. The last bin is closed, and empty bins are filled from a
    ``bins``-row range. Without values the result is empty.
    """
    v = F.col(column).cast("double")
    kept = values.where(v.isNotNull())
    if below is not None:
        kept = kept.where(v < F.lit(float(below)))
    kept = kept.select(v.alias("v"))
    ends = kept.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    one_value = ends["lo"] == ends["hi"]
    lo = F.when(one_value, ends["lo"] - 0.5).otherwise(ends["lo"])
    width = F.when(one_value, 1.0).otherwise(ends["hi"] - ends["lo"])
    idx = F.least(F.floor((F.col("v") - lo) / width * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = kept.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width / F.lit(bins)).alias("bin_lo"),
                    (lo + (F.col("bin") + 1) * width / F.lit(bins)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_users"))
            .where(F.col("bin_lo").isNotNull()))


def pearson(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """``n_pairs, pearson_r``: sample correlation; NULL for fewer than 2 pairs or a constant column.

    ``covar_samp / (stddev_samp * stddev_samp)`` with a safe division, because the
    built-in ``corr`` raises on a constant column under ANSI mode.
    """
    complete = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    r = F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd))
    n = F.count(F.lit(1))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return complete.agg(n.alias("n_pairs"),
                        F.when((n >= 2) & (F.stddev_samp(xd) > 0) & (F.stddev_samp(yd) > 0),
                               clipped).alias("pearson_r"))


def chi_square_independence(cells: DataFrame, row: str, col: str, count: str,
                            group: Sequence[str] = ()) -> DataFrame:
    """Pearson chi-square test of independence per ``group`` from a long table of cell counts.

    ``cells`` holds one row per (group, row, col) cell, zero cells included. Rows and
    columns whose total is zero are left out of the test. Returns ``group...,
    n_cells, statistic, dof, p_value``; statistic and p-value are NULL when ``dof``
    is 0. The totals are windows over one group's cells, which a contingency table
    keeps small, and the test itself is a single conditional aggregation.
    """
    group = list(group)
    g = Window.partitionBy(*group) if group else Window.partitionBy()
    c = F.col(count).cast("double")
    t = (cells.withColumn("_rt", F.sum(c).over(Window.partitionBy(*group, row)))
         .withColumn("_ct", F.sum(c).over(Window.partitionBy(*group, col)))
         .withColumn("_n", F.sum(c).over(g)))
    kept = (F.col("_rt") > 0) & (F.col("_ct") > 0)
    expected = F.col("_rt") * F.col("_ct") / F.col("_n")
    dof = (F.greatest(F.count_distinct(F.when(kept, F.col(row))) - 1, F.lit(0))
           * F.greatest(F.count_distinct(F.when(kept, F.col(col))) - 1, F.lit(0))).cast("int")
    out = t.groupBy(*group).agg(
        F.sum(F.col(count)).cast("bigint").alias("n_cells"),
        F.sum(F.when(kept, (c - expected) * (c - expected) / expected)).alias("_stat"),
        dof.alias("dof"))
    statistic = F.when(F.col("dof") > 0, F.col("_stat"))
    return out.select(*group, "n_cells", statistic.alias("statistic"), "dof",
                      chi2_p_value(statistic, F.col("dof")).alias("p_value"))


def chi_square_uniform(counts: DataFrame, column: str, categories: Sequence[int],
                       count: str = "n_lines") -> DataFrame:
    """Goodness-of-fit test of counts per category against an even spread.

    ``counts`` holds ``column`` and ``count``; categories missing from it count as
    zero and values outside ``categories`` are ignored. Returns ``n_lines,
    statistic, dof, p_value`` with NULL statistic and p-value when there are no lines.
    """
    spark = counts.sparkSession
    cats = spark.createDataFrame([(int(c),) for c in categories], f"{column} int")
    k = len(categories)
    observed = (F.broadcast(cats).join(
        counts.groupBy(column).agg(F.sum(count).alias("_o")), column, "left")
        .select(F.coalesce("_o", F.lit(0)).cast("double").alias("o")))
    n, e = F.sum("o"), F.col("e")
    observed = observed.crossJoin(observed.agg((n / F.lit(float(k))).alias("e")))  # one row beside the categories
    stat = F.when(n > 0, F.sum((F.col("o") - e) * (F.col("o") - e) / e))
    res = observed.agg(n.cast("bigint").alias("n_lines"), stat.alias("statistic"))
    return res.select("n_lines", "statistic", F.lit(k - 1).cast("int").alias("dof"),
                      chi2_p_value(F.col("statistic"), F.lit(k - 1)).alias("p_value"))
