"""Results of catalogue, quality and mining jobs, worked out by hand on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import prediction as PR
from cartlens.operators import products as P
from cartlens.operators.orders import current_orders
from cartlens.plans import descriptive, landing, timing
from cartlens.sources import files
from cartlens.sources.tables import LINES, PRODUCTS
from tests.shop_fixture import shop, write_shop

# Made-up faults among the train lines: a line of a prior order, a null and an unknown product, a repeat.
FAULTS = [(1, 11, 1, 0), (3, None, 3, 0), (3, 77, 4, 1), (5, 11, 1, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    folder = write_shop(spark, str(tmp_path_factory.mktemp("faulty")))
    train = shop(spark)["order_products_train"].union(spark.createDataFrame(FAULTS, LINES))
    train.write.mode("overwrite").parquet(f"{folder}/order_products_train.parquet")
    return folder


def test_lines_of_the_wrong_set_are_set_aside(spark, faulty, scratch):
    out = landing.split_lines_by_eval_set(spark, faulty, f"{scratch}/aside")
    assert {(r.source, r.status): r.n_lines for r in out.collect()} == {
        ("prior", "match"): 14, ("train", "match"): 10, ("train", "mismatch"): 1, ("train", "orphan"): 1}
    aside = spark.read.parquet(f"{scratch}/aside").collect()
    assert {(r.order_id, r.product_id, r.source, r.status) for r in aside} == {
        (1, 11, "train", "mismatch"), (99, 30, "train", "orphan")}


def test_line_quality_report(spark, faulty):
    names = ["n_rows", "n_null_product", "n_unknown_product", "n_orphan", "n_exact_repeats", "n_repeated_product"]
    got = {r.source: [r[n] for n in names] for r in landing.line_quality_report(spark, faulty).collect()}
    assert got == {"prior": [14, 0, 0, 0, 0, 1], "train": [12, 1, 1, 1, 1, 0]}


def test_top_products_per_department(spark, folder):
    rows = descriptive.top_products_per_department(spark, folder, k=1).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 10, 6), (2, 1, 20, 2), (3, 1, 30, 5)]  # 30 and 31 tie


def test_duplicate_names_ignore_case_space_and_accent_form(spark):
    names = ["Café  Noir", " café\tNOIR ", "Cafe Noir", None, None, "Lime", "lime\n"]
    products = spark.createDataFrame([(k, n, 1, 1) for k, n in enumerate(names)], PRODUCTS)
    got = {r.name_key: (r.n_products, r.product_ids) for r in P.duplicate_product_names(products).collect()}
    assert got == {"café noir": (2, [0, 1]), "lime": (2, [5, 6])}


def test_hours_against_an_even_spread(spark, folder):
    row = timing.chi_square_hour_uniform(spark, folder).first()  # one line at 16 and one at 20
    assert (row.n_lines, row.dof) == (2, 23) and row.statistic == pytest.approx(22.0)


def test_weekend_test_of_every_department(spark, folder):
    got = {r.department_id: r for r in timing.department_chi_square_all(spark, folder).collect()}
    assert {d: (r.n_cells, r.dof) for d, r in got.items()} == {1: (5, 2), 2: (2, 1), 3: (5, 2)}
    assert [got[d].statistic for d in (1, 2, 3)] == pytest.approx([35 / 12, 2.0, 20 / 9])


def test_reorder_gap_counts_an_order_once(spark):
    lines = spark.createDataFrame([(1, 10, 1), (1, 10, 1), (2, 10, 1), (3, 10, 0), (4, 10, 1), (9, 10, 1)],
                                  "order_id long, product_id long, reordered int")
    current = spark.createDataFrame([(1, 4.0), (2, 10.0), (3, 30.0), (4, None)], "order_id long, days_since_prior_order double")
    assert [tuple(r) for r in P.product_reorder_gap(lines, current).collect()] == [(10, 4, 7.0)]


def test_purchases_tell_the_last_order_from_those_before(spark):
    tables = shop(spark)
    bought = PR.purchases(tables["order_products_prior"], current_orders(tables["basket_orders"])).where("user_id = 1")
    names = ["up_orders", "up_last", "before_orders", "before_last", "reordered", "user_orders", "user_last"]
    assert {r.product_id: [r[n] for n in names] for r in bought.collect()} == {
        10: [2, 2, 1, 1, 1, 2, 2], 31: [2, 2, 1, 1, 1, 2, 2],
        30: [1, 1, 1, 1, None, 2, 2], 11: [1, 2, 0, None, 0, 2, 2]}


def test_csv_files_of_one_folder_may_order_columns_differently(spark, scratch):
    # Made-up exports for the test.
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("order_id,product_id,add_to_cart_order,reordered\n1,10,1,0\n2,20,1,1\n")
    with open(f"{scratch}/b c.csv", "w") as fh:
        fh.write('product_id,"order_id",reordered,add_to_cart_order,note\n30,3,1,2,x\n')
    with open(f"{scratch}/empty.csv", "w"):
        pass
    got = files.read_csv(spark, scratch, LINES).select(*LINES.fieldNames(), "note").collect()
    assert {tuple(r) for r in got} == {(1, 10, 1, 0, None), (2, 20, 1, 1, None), (3, 30, 2, 1, "x")}


def test_one_large_csv_file_is_read_by_several_tasks(spark, scratch):
    orders = shop(spark)["basket_orders"]
    many = orders.withColumn("order_id", F.explode(F.sequence(F.lit(1), F.lit(5000)))).coalesce(1)
    files.write_csv(many, f"{scratch}/orders")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    try:
        back = files.read_csv(spark, f"{scratch}/orders", orders.schema)
        assert back.rdd.getNumPartitions() > 1 and back.count() == many.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
