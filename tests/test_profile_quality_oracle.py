"""Profiling and quality jobs against their DuckDB forms on the stored tables."""

import pytest

from shoplens.operators import profile as P
from shoplens.operators import quality as Q
from shoplens.plans import jobs
from shoplens.sources.tables import NOT_NULL, PRIMARY_KEY, SCHEMAS
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("table_row_counts", jobs.table_row_counts, P.TABLE_ROW_COUNTS_SQL, ["table_name"]),
    ("table_profile", jobs.table_profile, P.TABLE_PROFILE_SQL, ["table_name"]),
    ("null_profile", jobs.null_profile, P.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    ("schema_catalog", jobs.schema_catalog, P.SCHEMA_CATALOG_SQL, ["table_name", "column_name"]),
    ("date_ranges", jobs.date_ranges, P.DATE_RANGES_SQL, ["column_name"]),
    ("distinct_values", jobs.distinct_values, P.DISTINCT_VALUES_SQL, ["column_name", "value"]),
    ("value_counts", jobs.value_counts, P.VALUE_COUNTS_SQL, ["column_name", "value"]),
    ("top_countries", jobs.top_countries, P.TOP_COUNTRIES_SQL, ["country"]),
    ("range_violations", jobs.range_violations, Q.RANGE_VIOLATIONS_SQL, ["table_name", "column_name", "row_key"]),
    ("suspect_lines", jobs.suspect_lines, Q.SUSPECT_LINES_SQL, ["order_item_id"]),
    ("negative_margin_products", jobs.negative_margin_products, Q.NEGATIVE_MARGIN_SQL, ["product_id"]),
    ("iqr_price_outliers", jobs.iqr_price_outliers, Q.IQR_PRICE_OUTLIERS_SQL, ["product_id"]),
    ("duplicate_emails", jobs.duplicate_emails, Q.DUPLICATE_EMAILS_SQL, ["email_key"]),
    ("duplicate_order_lines", jobs.duplicate_order_lines, Q.DUPLICATE_ORDER_LINES_SQL,
     ["order_id", "product_id", "quantity", "unit_price", "discount"]),
    ("orphan_orders", jobs.orphan_orders, Q.ORPHAN_ORDERS_SQL, ["order_id"]),
    ("orphan_order_lines", jobs.orphan_order_lines, Q.ORPHAN_ORDER_LINES_SQL, ["order_item_id"]),
    ("orphan_reviews", jobs.orphan_reviews, Q.ORPHAN_REVIEWS_SQL, ["review_id"]),
    ("referential_integrity", jobs.referential_integrity, Q.REFERENTIAL_INTEGRITY_SQL, ["check_name"]),
    ("raw_export_audit", jobs.raw_export_audit, Q.RAW_EXPORT_AUDIT_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected, key)


def test_schema_catalog_lists_declared_columns(spark, sf_mid):
    rows = jobs.schema_catalog(spark, sf_mid).collect()
    assert len(rows) == sum(len(s.fields) for s in SCHEMAS.values())
    by_key = {(r.table_name, r.column_name): r for r in rows}
    assert by_key[("order_lines", "unit_price")].data_type == "decimal(12,2)"
    assert by_key[("shop_orders", "order_date")].data_type == "timestamp_ntz"
    assert by_key[("supplier_catalog", "SKU")].primary_key is True
    assert by_key[("web_visits", "session_id")].primary_key is False
    for table, cols in NOT_NULL.items():
        for c in cols:
            assert by_key[(table, c)].not_null is True
    assert sum(r.primary_key for r in rows) == len(PRIMARY_KEY)
    assert [r.position for r in rows if r.table_name == "shop_products"] == list(range(1, 7))


def test_tile_fences_find_the_one_price_far_above_its_peers(spark):
    # Twelve prices make four tiles of three: fences come from 3 (end of tile 1) and 7 (start of tile 3).
    prices = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 19, 20]
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(prices)], "product_id long, unit_price double")
    assert [r.unit_price for r in Q.ntile_outliers(df, "unit_price", "product_id").collect()] == [20.0]
