"""Distribution functions that Spark SQL lacks, as Arrow-batched pandas UDFs.

These run on final, already-aggregated rows (one per test), never per input line.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_survival(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for X chi-square with integer ``dof`` degrees of freedom.

    Uses the closed forms of the regularised upper incomplete gamma function for
    integer and half-integer shape: a finite Poisson sum for even ``dof`` and
    ``erfc`` plus a finite sum for odd ``dof``.
    """
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    x = max(float(statistic), 0.0) / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= x / i
            total += term
        return min(1.0, math.exp(-x) * total)
    total = math.erfc(math.sqrt(x))
    if dof > 1:
        # terms x^(i - 1/2) / Gamma(i + 1/2) for i = 1 .. (dof - 1) / 2
        term = math.sqrt(x) / math.gamma(1.5)
        acc = term
        for i in range(2, (dof - 1) // 2 + 1):
            term *= x / (i - 0.5)
            acc += term
        total += math.exp(-x) * acc
    return min(1.0, total)


def _survival_values(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    out = [None if (pd.isna(s) or pd.isna(d)) else chi2_survival(float(s), int(d))
           for s, d in zip(statistic, dof)]
    return pd.Series(out, dtype="float64")


_survival_udf = F.pandas_udf(_survival_values, T.DoubleType())


def chi2_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Column of chi-square upper-tail probabilities."""
    statistic = F.col(statistic) if isinstance(statistic, str) else statistic
    dof = F.col(dof) if isinstance(dof, str) else dof
    return F.when(statistic.isNotNull() & (dof > 0), _survival_udf(statistic, dof))
