"""Purchase-history operators on hand-sized orders made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlens.operators import history as H
from cartlens.operators.orders import ORDER_COLUMNS, current_orders, order_versions, orders_as_of
from cartlens.plans import history
from cartlens.sources.current_table import UpdateLog
from cartlens.sources.tables import LINES, ORDERS, PRODUCTS
from tests.shop_fixture import write_shop

T0 = dt.datetime(2026, 3, 1)


def orders(spark, rows):
    """Rows of order_id, user_id, order_number and gap."""
    return spark.createDataFrame([(o, u, "prior", n, 1, 10, g, T0) for o, u, n, g in rows], ORDERS)


def lines(spark, pairs):
    return spark.createDataFrame([(o, p, 1, 0) for o, p in pairs], LINES)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_history_counts_orders_since_the_last_purchase(spark):
    current = orders(spark, [(1, 7, 1, None), (2, 7, 2, 3.0), (3, 7, 3, 4.0), (4, None, 1, None)])
    bought = lines(spark, [(1, 10), (1, 10), (2, 10), (1, 11), (4, 10), (9, 10), (3, None)])
    assert rows(H.customer_product_history(bought, current)) == {(7, 10, 2, 1, 2, 1), (7, 11, 1, 1, 1, 2)}


def test_cycle_sums_gaps_and_skips_unknown_ones(spark):
    current = orders(spark, [(1, 7, 1, None), (2, 7, 2, 3.0), (3, 7, 3, 4.0), (4, 7, 4, None), (5, 7, 5, 6.0),
                             (6, 8, 1, None), (7, 8, 2, 20.0)])
    bought = lines(spark, [(1, 10), (3, 10), (3, 10), (5, 10), (4, 11), (5, 11), (6, 10), (7, 10)])
    # product 10: 3 + 4 days, then an unknown gap; another customer 20 days. The median is the lower one.
    assert rows(H.product_purchase_cycle(bought, current)) == {(10, 2, 13.5, 7.0), (11, 1, 6.0, 6.0)}


def test_substitutes_come_from_single_switches_within_an_aisle(spark):
    products = spark.createDataFrame([(10, "a", 1, 1), (11, "b", 1, 1), (12, "c", 1, 1), (20, "d", 2, 1), (30, "e", None, 1)], PRODUCTS)
    current = orders(spark, [(u * 10 + n, u, n, None) for u in range(1, 5) for n in (1, 2)])
    switched = [(u * 10 + n, p) for u in (1, 2, 3) for n, p in ((1, 10), (2, 11), (1, 20), (2, 20))]
    found = H.substitute_products(lines(spark, [*switched, (41, 10), (42, 12)]), products, current).collect()
    assert [(r.product_id, r.rank, r.substitute_id, r.n_switches) for r in found] == [(10, 1, 11, 3)]
    assert found[0].score == pytest.approx(3 / (4 * 3 / 4 + 1))


def test_flag_audit_sets_aside_lines_that_disagree(spark, scratch):
    folder = write_shop(spark, f"{scratch}/shop")
    counts = rows(history.reorder_flag_audit(spark, folder, f"{scratch}/out"))
    assert sum(r[3] for r in counts if r[0] == "prior") == 14 and ("train", 0, None, 1) in counts
    review = spark.read.parquet(f"{scratch}/out/review")
    # Flags are 1 for products 10 and 31; order 2 repeats both, order 7 repeats 30 of order 6.
    assert {(r.order_id, r.product_id) for r in review.where("source = 'prior'").collect()} == {
        (1, 10), (1, 31), (4, 10), (4, 31), (6, 10), (7, 30)}


def test_compaction_leaves_the_table_as_it_is(spark, scratch):
    log = UpdateLog(spark, f"{scratch}/log", "k bigint, v bigint")
    write = lambda batch, pairs: log.write(spark.createDataFrame(pairs, "k bigint, v bigint"), batch)
    write(0, [(1, 1), (2, 1), (None, 4)])
    write(1, [(1, 2)])
    before = rows(log.read(["k"]))
    log.compact(["k"])
    assert rows(log.read(["k"])) == before == {(1, 2), (2, 1), (None, 4)}
    write(2, [(2, None)])
    assert rows(log.read(["k"])) == {(1, 2), (2, None), (None, 4)}


def test_repeat_curve_counts_customers_who_have_not_returned(spark):
    current = orders(spark, [(1, 7, 1, None), (2, 7, 2, 5.0), (3, 7, 3, 4.0), (4, 8, 1, None), (5, 8, 2, 7.0), (6, 9, 1, None), (7, 9, 2, -1.0)])
    bought = lines(spark, [(1, 10), (2, 10), (2, 10), (3, None), (4, 10), (5, 11), (6, 10), (7, 10)])
    # Customer 7 returns after 5 days and is then open for 4; 8 stays open for 7; the gap of 9 is unknown but for its last order.
    assert rows(H.repeat_purchase_curve(bought, current)) == {(10, 5.0, 2, 1, 0.5)}


def test_cohorts_have_a_row_for_quiet_weeks(spark):
    day = lambda n: T0 + dt.timedelta(days=n)  # day 0 is a Sunday
    log = spark.createDataFrame([(o, u, "prior", 1, 1, 10, None, day(n)) for o, u, n in
                                 [(1, 7, 0), (1, 7, 9), (2, 8, -6), (3, 7, 15), (4, None, 40), (5, 9, 1)]], ORDERS)
    monday = dt.date(2026, 2, 23)
    found = rows(H.cohort_retention(log))
    assert {r for r in found if r[0] == monday} == {(monday, 0, 2, 2, 1.0), (monday, 1, 2, 0, 0.0), (monday, 2, 2, 0, 0.0), (monday, 3, 2, 1, 0.5)}
    assert len(found) == 7


def test_past_order_tables_come_from_the_versions(spark):
    log = spark.createDataFrame([(1, 7, " Prior", 1, d, 10, None, T0 + dt.timedelta(days=d)) for d in (2, 0, 0, 5)] +
                                [(2, 8, "train", 1, 1, 10, None, T0 + dt.timedelta(days=3))], ORDERS)
    versions = order_versions(log)
    assert versions.count() == 4
    for d, wanted in ((-1, {}), (0, {1: 0}), (1, {1: 0}), (4, {1: 2, 2: 1}), (9, {1: 5, 2: 1})):
        past = orders_as_of(versions, F.lit(T0 + dt.timedelta(days=d))).collect()
        assert {r.order_id: r.order_dow for r in past} == wanted
    assert rows(orders_as_of(versions, F.lit(T0 + dt.timedelta(days=9)))) == rows(current_orders(log, clean_set=True).select(*ORDER_COLUMNS))
