"""Cohort and basket jobs: DuckDB forms and hand-worked cases."""

import datetime as dt

import pytest

from shoplens.operators import baskets as B
from shoplens.operators import cohorts as C
from shoplens.plans import jobs
from shoplens.sources.tables import ShopTables
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("cohort_sizes", jobs.cohort_sizes, C.COHORT_SIZES_SQL, ["cohort_month"]),
    ("cohort_retention", jobs.cohort_retention, C.COHORT_RETENTION_SQL, ["cohort_month", "month_offset"]),
    ("cohort_matrix", jobs.cohort_matrix, C.COHORT_MATRIX_SQL, ["cohort_month"]),
    ("retention_curve", jobs.retention_curve, C.RETENTION_CURVE_SQL, ["month_offset"]),
    ("basket_pair_counts", jobs.basket_pair_counts, B.BASKET_PAIR_COUNTS_SQL, ["product_a", "product_b"]),
    ("basket_rules", jobs.basket_rules, B.BASKET_RULES_SQL, ["product_a", "product_b"]),
    ("category_affinity", jobs.category_affinity, B.CATEGORY_AFFINITY_SQL, ["cat_a", "cat_b"]),
    ("top_basket_pairs", jobs.top_basket_pairs, B.TOP_BASKET_PAIRS_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected, key)


def test_retention_rounds_the_exact_ratio_half_even(spark):
    customers = spark.createDataFrame(
        [(i, dt.date(2024, 1, 31) if i == 0 else dt.date(2024, 1, 5)) for i in range(32)],
        "customer_id long, signup_date date")
    orders = spark.createDataFrame(
        [(1, 0, dt.datetime(2024, 2, 1, 9), "completed"), (2, 0, dt.datetime(2024, 2, 1, 10), "completed")],
        "order_id long, customer_id long, order_date timestamp_ntz, status string")
    rows = C.cohort_retention(customers, orders).collect()
    assert [(r.month_offset, r.active_customers, r.cohort_size, r.retention_rate) for r in rows] == [(1, 1, 32, 0.0312)]


def test_rules_of_a_worked_case(spark):
    lines = spark.createDataFrame(
        [(o, p, 1) for o, items in [(1, "AB"), (2, "AB"), (3, "AB"), (4, "A"), (5, "C")] for p in items]
        + [(1, "A", 2)],  # a repeated line adds nothing
        "order_id long, product_id string, quantity int")
    r = B.pair_rules(B.product_baskets(lines), 3).first()
    assert (r.item_a, r.item_b, r.pair_orders, r.total_orders) == ("A", "B", 3, 5)
    assert (r.support, r.confidence_a_to_b, r.lift) == (0.6, 0.75, 1.25)


def test_top_pairs_rank_before_labels(spark, sf_mid):
    top = jobs.top_basket_pairs(spark, sf_mid).toPandas()
    rules = jobs.basket_rules(spark, sf_mid).toPandas()
    assert len(top) <= 25 and top["rank"].is_unique
    best = rules.assign(x=rules.pair_orders * rules.total_orders / (rules.orders_a * rules.orders_b)).sort_values(
        ["x", "product_a", "product_b"], ascending=[False, True, True]).head(25)
    assert set(top["product_a"]) <= set(best["product_a"])


def test_zero_fill_lists_observable_cells_without_activity(spark):
    customers = spark.createDataFrame(
        [(1, dt.date(2024, 1, 10)), (2, dt.date(2024, 1, 20)), (3, dt.date(2024, 3, 2))],
        "customer_id long, signup_date date")
    orders = spark.createDataFrame(
        [(10, 1, dt.datetime(2024, 1, 15, 8), "completed"), (11, 2, dt.datetime(2024, 3, 9, 8), "completed"),
         (12, 3, dt.datetime(2024, 4, 1, 8), "cancelled")],
        "order_id long, customer_id long, order_date timestamp_ntz, status string")
    plain = {(r.cohort_month, r.month_offset): r.active_customers
             for r in C.cohort_retention(customers, orders).collect()}
    assert plain == {("2024-01", 0): 1, ("2024-01", 2): 1}
    filled = {(r.cohort_month, r.month_offset): (r.active_customers, r.retention_rate)
              for r in C.cohort_retention(customers, orders, zero_fill=True).collect()}
    # The last completed order is in March 2024: January's offsets 0-2 and March's offset 0 are observable.
    assert filled == {("2024-01", 0): (1, 0.5), ("2024-01", 1): (0, 0.0), ("2024-01", 2): (1, 0.5),
                      ("2024-03", 0): (0, 0.0)}
    curve = {r.month_offset: (r.mean_retention, r.cohorts)
             for r in C.retention_curve(C.cohort_retention(customers, orders, zero_fill=True)).collect()}
    assert curve == {0: (0.25, 2), 1: (0.0, 1), 2: (0.5, 1)}


def test_zero_fill_adds_only_zero_cells(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    plain = {(r.cohort_month, r.month_offset): r.retention_rate
             for r in C.cohort_retention(t.customers, t.orders).collect()}
    filled = C.cohort_retention(t.customers, t.orders, zero_fill=True).collect()
    got = {(r.cohort_month, r.month_offset): r.retention_rate for r in filled}
    assert set(plain) <= set(got)
    assert all(got[k] == v for k, v in plain.items())
    assert all(v == 0.0 for k, v in got.items() if k not in plain)
    last = t.orders.filter("status = 'completed'").agg({"order_date": "max"}).first()[0]
    last_index = last.year * 12 + last.month - 1
    for month, offset in got:
        y, m = map(int, month.split("-"))
        assert y * 12 + m - 1 + offset <= last_index and 0 <= offset <= C.MAX_OFFSET
