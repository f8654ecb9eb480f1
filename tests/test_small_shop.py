"""Exact results on the hand-sized shop, worked out by hand."""

import pytest

from cartlens.operators import lines as L
from cartlens.operators import products as P
from cartlens.operators import stats as S
from cartlens.operators import timing as T
from cartlens.operators import users as U
from cartlens.operators.orders import current_orders
from cartlens.plans import descriptive, timing
from tests.shop_fixture import shop, write_shop


@pytest.fixture(scope="module")
def tables(spark):
    return shop(spark)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def current(tables):
    return current_orders(tables["basket_orders"])


@pytest.fixture(scope="module")
def lines(tables):
    return L.union_lines(tables["order_products_prior"], tables["order_products_train"])


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_current_orders_take_latest_load(current):
    rows = {r.order_id: r for r in current.collect()}
    assert len(rows) == 10
    assert rows[7].order_hour_of_day is None and rows[7].eval_set == "prior"


def test_counts(tables, lines):
    assert lines.count() == 22
    row = U.distinct_counts(tables["basket_orders"], lines).first()
    assert (row.n_users, row.n_orders_with_lines) == (4, 9)


def test_basket_sizes(lines):
    sizes = as_dict(L.basket_sizes(lines), "order_id", "basket_size")
    assert sizes == {1: 3, 2: 3, 4: 3, 7: 3, 8: 3, 3: 2, 5: 2, 6: 2, 99: 1}
    assert sum(sizes.values()) == 22


def test_avg_basket_size(current, lines):
    got = as_dict(U.avg_basket_size(current, lines), "user_id", "avg_basket_size")
    assert got.keys() == {1, 2, 3}
    assert got[1] == pytest.approx(8 / 3) and got[2] == pytest.approx(2.5) and got[3] == pytest.approx(8 / 3)


def test_top_products_breaks_ties_by_lower_id(lines):
    rows = [tuple(r) for r in P.top_products(lines, 2).collect()]
    assert rows == [(10, 6), (30, 5)]


def test_avg_reorder_interval_and_histogram(current):
    got = as_dict(U.avg_reorder_interval(current), "user_id", "avg_days")
    assert got == {1: 18.5, 2: 10.0, 3: 5.0, 4: None}
    hist = S.equal_width_histogram(U.avg_reorder_interval(current), "avg_days", 4).orderBy("bin").collect()
    assert [r.n_users for r in hist] == [1, 1, 0, 1]
    assert hist[0].bin_lo == 5.0 and hist[-1].bin_hi == 18.5


def test_user_activity_and_correlation(current, lines):
    act = sorted(tuple(r) for r in U.user_activity(current, lines).collect())
    assert act == [(1, 3, 8), (2, 2, 5), (3, 4, 8)]
    r = S.pearson(U.user_activity(current, lines), "n_orders", "n_items").first()
    assert r.n_pairs == 3 and r.pearson_r == pytest.approx(0.866025, abs=1e-6)


def test_daypart_share_of_department(tables, current, lines):
    chosen = T.department_products(tables["products"], tables["departments"], "alcohol")
    grid = T.segment_grid(lines, chosen, current)
    row = T.daypart_share(grid).first()
    assert (row.n_lines, row.n_morning, row.n_evening) == (9, 2, 4)
    assert row.morning_share == pytest.approx(2 / 9) and row.evening_share == pytest.approx(4 / 9)
    cells = {r.order_dow: (r.n_morning, r.n_evening) for r in T.dow_daypart_counts(grid).collect()}
    assert cells == {0: (1, 1), 1: (1, 0), 6: (0, 2)}
    shares = T.weekend_daypart_share(T.dow_daypart_counts(grid)).first()
    assert shares.morning_share == pytest.approx(0.4) and shares.evening_share == pytest.approx(0.6)


def test_name_pattern_is_case_sensitive(tables, current, lines):
    grid = T.segment_grid(lines, T.pattern_products(tables["products"], "%Ice Cream%"), current)
    row = T.daypart_counts(grid).first()
    assert (row.n_lines, row.n_morning, row.n_evening) == (2, 1, 1)


def test_chi_square_independence(spark, folder):
    row = timing.chi_square_dow_daypart(spark, folder).first()
    assert row.statistic == pytest.approx(2.916667, abs=1e-6)
    assert row.dof == 2 and row.p_value == pytest.approx(0.232624, abs=1e-6)


def test_chi_square_is_symmetric(spark):
    cells = spark.createDataFrame([(6, "m", 0), (6, "e", 2), (0, "m", 1), (0, "e", 1), (1, "m", 1), (1, "e", 0)],
                                  "r int, c string, n long")
    a = S.chi_square_independence(cells, "r", "c", "n").first()
    b = S.chi_square_independence(cells, "c", "r", "n").first()
    assert a.statistic == pytest.approx(b.statistic) and a.dof == b.dof


def test_chi_square_drops_empty_rows(spark):
    cells = spark.createDataFrame([(6, "m", 0), (6, "e", 0), (0, "m", 3), (0, "e", 1), (1, "m", 1), (1, "e", 2)],
                                  "r int, c string, n long")
    row = S.chi_square_independence(cells, "r", "c", "n").first()
    assert row.dof == 1 and row.n_cells == 7


def test_order_lookup_accepts_text_id(lines):
    assert L.order_lookup(lines, "7").count() == 3
    assert L.order_lookup(lines, 7).count() == 3
    assert L.order_lookup(lines, 12345).count() == 0


def test_orders_by_dow_is_busiest_first(spark, folder):
    rows = descriptive.orders_by_dow(spark, folder).collect()
    counts = [r.n_orders for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert rows[0].order_dow == 0 and rows[0].n_orders == 3


def test_department_by_hour_is_descending(spark, folder):
    hours = [r.order_hour_of_day for r in timing.department_by_hour(spark, folder).collect()]
    known = [h for h in hours if h is not None]
    assert known == sorted(known, reverse=True) and hours[-1] is None
