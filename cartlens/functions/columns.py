"""Scalar column helpers: ratios, dayparts and text normal forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Daypart definitions of the department study: morning is hours 9 to 16, evening
# hours 18 to 23; hours 0 to 8 and hour 17 belong to neither.
MORNING_HOURS = (9, 16)
EVENING_HOURS = (18, 23)
# The three days the study treats as the weekend, as order_dow values.
WEEKEND_DAYS = (6, 0, 1)


def ratio(part: Column | str, whole: Column | str, scale: float = 1.0) -> Column:
    """``part * scale / whole`` as a double; NULL when ``whole`` is zero or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(part.cast("double") * F.lit(float(scale)), whole.cast("double"))


def in_hours(hour: Column | str, hours: tuple[int, int]) -> Column:
    hour = F.col(hour) if isinstance(hour, str) else hour
    return hour.between(hours[0], hours[1])


def is_morning(hour: Column | str = "order_hour_of_day") -> Column:
    return F.coalesce(in_hours(hour, MORNING_HOURS), F.lit(False))


def is_evening(hour: Column | str = "order_hour_of_day") -> Column:
    return F.coalesce(in_hours(hour, EVENING_HOURS), F.lit(False))


def clean_eval_set(col: Column | str = "eval_set") -> Column:
    """The order set name trimmed and lower-cased (``' Prior'`` becomes ``'prior'``)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name))


_composed_udf = F.pandas_udf(_composed, T.StringType())


def composed(col: Column | str) -> Column:
    """The text with composed accents (Unicode form NFC)."""
    return _composed_udf(F.col(col) if isinstance(col, str) else col)


def name_key(col: Column | str = "product_name") -> Column:
    """Normal form of a product name: NFC, lower case, white space trimmed and collapsed.

    Spark has no Unicode normalisation function, so that one step runs as an
    Arrow-batched pandas UDF.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(composed(col)), r"[ \t\n\r\f\x0B]+", " "))
