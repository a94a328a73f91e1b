"""Revenue jobs against their DuckDB forms on the stored tables."""

import pytest

from shoplens.operators import revenue as R
from shoplens.plans import jobs
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("purchase_lines", jobs.purchase_lines, R.PURCHASE_LINES_SQL, ["order_item_id"]),
    ("order_totals", jobs.order_totals, R.ORDER_TOTALS_SQL, ["customer_id", "order_id"]),
    ("monthly_revenue", jobs.monthly_revenue, R.MONTHLY_REVENUE_SQL, ["month"]),
    ("monthly_revenue_by_category", jobs.monthly_revenue_by_category, R.MONTHLY_REVENUE_BY_CATEGORY_SQL,
     ["category", "month"]),
    ("trimmed_monthly_revenue", jobs.trimmed_monthly_revenue, R.TRIMMED_MONTHLY_REVENUE_SQL, ["month"]),
    ("category_revenue", jobs.category_revenue, R.CATEGORY_REVENUE_SQL, ["category"]),
    ("aov_by_payment", jobs.aov_by_payment, R.AOV_BY_PAYMENT_SQL, ["payment_method"]),
    ("top_customers", jobs.top_customers, R.TOP_CUSTOMERS_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected, key)
