"""Validation, the current-orders table, CSV and JSON round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cartlens.operators.orders import current_orders
from cartlens.sources import files
from cartlens.sources.current_table import CurrentOrdersTable, UpdateLog
from cartlens.sources.tables import LINES, ORDERS, PRODUCTS
from cartlens.sources.validate import load_and_validate
from tests.shop_fixture import orders_rows, write_shop


def test_validation_counts_and_reasons(spark, data_root, scratch):
    import os
    out = load_and_validate(spark, os.path.join(data_root, "odd"), scratch)
    rows = {r.table_name: r for r in out.collect()}
    for r in rows.values():
        assert r.n_read == r.n_valid + r.n_rejected
    bad = spark.read.parquet(f"{scratch}/quarantine/basket_orders")
    reasons = {r.reject_reason for r in bad.select("reject_reason").distinct().collect()}
    assert reasons <= {"null_order_id", "order_dow_out_of_range", "order_hour_of_day_out_of_range",
                       "days_since_prior_order_out_of_range"}
    # each rejected row breaks its named rule and keeps all of its columns
    assert set(bad.columns) == set(ORDERS.fieldNames()) | {"reject_reason"}
    dow_bad = bad.where(F.col("reject_reason") == "order_dow_out_of_range")
    assert dow_bad.where(F.col("order_dow").between(0, 6)).count() == 0


def test_first_broken_rule_is_reported(spark, scratch):
    rows = [(1, 1, "prior", 1, 9, 30, 50.0, None), (2, 1, "prior", 1, 3, 30, 50.0, None),
            (3, 1, "prior", 1, 3, 10, -1.0, None), (4, None, "prior", 1, None, None, None, None)]
    df = spark.createDataFrame(rows, ORDERS)
    df.write.parquet(f"{scratch}/in/basket_orders.parquet")
    out = load_and_validate(spark, f"{scratch}/in", f"{scratch}/out", tables=("basket_orders",)).first()
    assert (out.n_read, out.n_valid, out.n_rejected) == (4, 1, 3)
    got = {r.order_id: r.reject_reason for r in spark.read.parquet(f"{scratch}/out/quarantine/basket_orders").collect()}
    assert got == {1: "order_dow_out_of_range", 2: "order_hour_of_day_out_of_range",
                   3: "days_since_prior_order_out_of_range"}


def test_merge_is_order_and_batch_independent(spark, data_root, scratch):
    import os
    log = spark.read.parquet(os.path.join(data_root, "odd", "basket_orders.parquet"))
    want = sorted(map(tuple, current_orders(log, clean_set=True).collect()), key=str)
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=3)
    random.Random(4).shuffle(parts)
    table = CurrentOrdersTable(spark, f"{scratch}/t")
    for p in parts:
        table.merge(p)
    table.merge(parts[0])  # replaying a batch changes nothing
    got = sorted(map(tuple, table.read().collect()), key=str)
    assert got == want
    assert table.version() == 4


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up catalogue names with quotes, commas, tabs, edge spaces, an empty
    # string and a decomposed accent.
    rows = [(1, 'Say "cheese", please', 1, 1), (2, "\ttabbed\t", 1, 1), (3, "  spaced  ", 2, 2),
            (4, "", 2, 2), (5, None, None, None), (6, "Café au lait", 3, 3), (7, "a\nb", 3, 3)]
    src = spark.createDataFrame(rows, PRODUCTS)
    files.write_csv(src, f"{scratch}/p")
    back = files.read_csv(spark, f"{scratch}/p", PRODUCTS)
    assert files.multiset_difference_count(src, back) == 0


def test_csv_binds_columns_by_header(spark, scratch):
    # Made-up export with reordered and extra columns.
    with open(f"{scratch}/p.csv", "w") as fh:
        fh.write("department_id,extra,product_name,product_id,aisle_id\n3,x,Lime,31,7\n")
    row = files.read_csv(spark, f"{scratch}/p.csv", PRODUCTS).first()
    assert (row.product_id, row.product_name, row.department_id, row.extra) == (31, "Lime", 3, "x")


def test_json_result_round_trip_keeps_null_keys(spark, scratch):
    df = spark.createDataFrame([(None, 3), (1, 2)], "order_dow int, n_orders bigint")
    files.write_json_result(df, f"{scratch}/r")
    files.write_json_result(df, f"{scratch}/r")  # rerun overwrites
    back = files.read_json_result(spark, f"{scratch}/r", df.schema)
    assert files.multiset_difference_count(df, back) == 0


def test_csv_folder_loads_every_table(spark, scratch, tmp_path_factory):
    from cartlens.sources.tables import load_tables
    folder = write_shop(spark, str(tmp_path_factory.mktemp("shop_csv_src")))
    tables = load_tables(spark, folder)
    for name, df in tables.items():
        files.write_csv(df, f"{scratch}/csv/{name}.csv")
    loaded = files.load_csv_tables(spark, f"{scratch}/csv")
    for name, df in tables.items():
        assert files.compare_multisets(df, loaded[name].select(*df.columns))[2] == 0


def test_csv_without_schema_infers_types(spark, scratch):
    # Made-up export for the test.
    with open(f"{scratch}/d.csv", "w") as fh:
        fh.write("department_id,department\n1,frozen\n2,bakery\n")
    df = files.read_csv(spark, f"{scratch}/d.csv")
    assert dict(df.dtypes) == {"department_id": "int", "department": "string"}


def test_update_log_replays_and_resolves_latest(spark, scratch):
    log = UpdateLog(spark, f"{scratch}/log", "k bigint, v bigint")
    assert log.read(["k"]).count() == 0
    log.write(spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "k bigint, v bigint"), 0)
    log.write(spark.createDataFrame([(1, 11)], "k bigint, v bigint"), 1)
    log.write(spark.createDataFrame([(1, 11)], "k bigint, v bigint"), 1)  # replayed batch
    got = sorted((r.k if r.k is not None else -1, r.v) for r in log.read(["k"]).collect())
    assert got == [(-1, 5), (1, 11), (2, 20)]
    assert log.read_all().count() == 4


def test_order_log_is_merged_once_and_survives_a_stop_before_the_merge(spark, scratch):
    rows = orders_rows()
    log, table = UpdateLog(spark, f"{scratch}/ck-landed", ORDERS), CurrentOrdersTable(spark, f"{scratch}/orders")
    for batch in range(3):  # logged, but stopped before the merge
        log.write(spark.createDataFrame(rows[batch::4], ORDERS), batch)
    assert table.version() == 0
    log.write(spark.createDataFrame(rows[3::4], ORDERS), 3)
    table.merge_log(log)
    table.merge_log(log)  # nothing new
    assert table.version() == 1 and table.read().count() == 10


def test_files_of_one_header_are_read_in_one_pass(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    for k, text in enumerate(["order_id,reordered,product_id,add_to_cart_order\n1,0,10,1\n", "order_id,reordered,product_id,add_to_cart_order\n2,1,11,1\n"]):
        with open(f"{scratch}/lines/{k}.csv", "w") as file:
            file.write(text)
    read = lambda: files.read_csv(spark, f"{scratch}/lines", LINES, same_header=True).select("order_id", "product_id").collect()
    assert sorted(map(tuple, read())) == [(1, 10), (2, 11)]
    with open(f"{scratch}/lines/2.csv", "w") as file:
        file.write("product_id,order_id,reordered,add_to_cart_order\n12,3,0,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read()
