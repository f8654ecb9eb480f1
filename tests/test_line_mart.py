"""The wide line table: cutoffs and repeated updates don't change it."""

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import line_mart as LM
from cartlens.plans.landing import LINE_MART_REFRESH_SQL, line_mart_refresh
from cartlens.sources.current_table import SnapshotTable
from cartlens.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("cutoff", ["2020-01-01 00:00:00+00:00", "2026-03-10 00:00:00+00:00", "2030-01-01 00:00:00+00:00"])
def test_any_cutoff_gives_the_same_table(spark, data_root, cutoff):
    base = os.path.join(data_root, "odd")
    assert_same(line_mart_refresh(spark, base, cutoff), duck(base), LINE_MART_REFRESH_SQL)


def test_repeated_and_older_loads_change_nothing(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    want = rows_of_spark(line_mart_refresh(spark, base, table_dir=scratch))
    mart, loads = SnapshotTable(spark, scratch, LM.SCHEMA), read_table(spark, base, "basket_orders")
    mart.commit(LM.with_orders(mart.read(), loads))
    mart.commit(LM.with_orders(mart.read(), loads.where(F.col("loaded_at") < "2026-04-01")))
    assert rows_of_spark(mart.read().drop("order_loaded_at")) == want
