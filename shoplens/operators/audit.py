"""The data audit: one (section, metric, value) row per check over all eight inputs.

Each table is read once for all its per-row checks: the row count, the
missing cells of every column and the table's range and value checks are
conditional counts of a single aggregate. Checks that need grouping
(duplicates), quantiles (price fences) or another table (references) add
their own passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import profile, quality
from shoplens.sources.tables import ALL_TABLES, SCHEMAS


def _metric(section: str, metric: str, value: Column, df: DataFrame) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(section).alias("section"), F.lit(metric).alias("metric"), "value")


def row_checks(section: str, df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """rows, stored columns, missing_<column> (for columns holding a NULL) and each condition count, in one pass."""
    names = ["rows", "columns", *[f"missing_{c}" for c in df.columns], *checks]
    exprs = [F.count(F.lit(1)), F.lit(len(df.columns)), *[F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns], *[
        F.count_if(cond) for cond in checks.values()]]
    wide = df.agg(*[e.cast("bigint").alias(f"_v{i}") for i, e in enumerate(exprs)])
    pairs = ", ".join(f"'{n}', `_v{i}`" for i, n in enumerate(names))
    long = wide.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")
    # Only the per-column missing counts are left out when zero; every named check always has a row.
    keep = ~F.col("metric").isin(*[f"missing_{c}" for c in df.columns]) | (F.col("value") > 0)
    return long.filter(keep).select(F.lit(section).alias("section"), "metric", "value")


def _no_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def data_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sizes, missing cells, duplicates, range breaks, outliers and broken references as metric rows."""
    c, p, o, li, r = (tables[n] for n in ("shop_customers", "shop_products", "shop_orders", "order_lines",
                                           "product_reviews"))
    legacy, cat = tables["legacy_contacts"], tables["supplier_catalog"]
    checks: dict[str, dict[str, Column]] = {name: {} for name in tables}
    checks["shop_customers"]["age_out_of_range"] = quality.out_of_range("age", *quality.AGE_RANGE)
    checks["shop_products"]["cost_above_price"] = _no_null(F.col("cost") > F.col("unit_price"))
    checks["order_lines"].update({
        "zero_price_lines": _no_null(F.col("unit_price") <= 0),
        "return_lines": _no_null(F.col("quantity") < 0),
        "discount_out_of_range": quality.out_of_range("discount", *quality.DISCOUNT_RANGE),
    })
    checks["product_reviews"]["rating_out_of_range"] = quality.out_of_range("rating", *quality.RATING_RANGE)
    checks["legacy_contacts"].update(quality.legacy_flags(legacy))
    parts = [row_checks(name, df, checks[name]) for name, df in tables.items()]
    prof = profile.table_profile(tables)
    parts += [
        prof.select(F.col("table_name").alias("section"), F.lit("exact_duplicate_rows").alias("metric"),
                    F.col("duplicate_rows").alias("value")),
        _metric("shop_customers", "duplicate_emails", F.coalesce(F.sum("surplus"), F.lit(0)),
                quality.duplicate_emails(c).filter(F.col("email_key").isNotNull())),
        _metric("shop_products", "unit_price_outliers", F.count(F.lit(1)),
                quality.iqr_outliers(p, "unit_price", "product_id")),
        _metric("order_lines", "duplicate_lines", F.coalesce(F.sum("surplus"), F.lit(0)), quality.duplicate_lines(li)),
        quality.referential_integrity(c, p, o, li, r).select(
            F.lit("integrity").alias("section"), F.col("check_name").alias("metric"), F.col("orphans").alias("value")),
        _metric("supplier_catalog", "skus_not_in_products", F.count(F.lit(1)),
                quality.orphan_rows(cat.select("SKU"), p, "SKU", "product_id")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# DuckDB form over the stored tables, used to test the audit. Columns are counted as stored in each
# file; the named checks come from the single-check forms of the quality module.
_TABLE_CHECKS_SQL: dict[str, dict[str, str]] = {
    "shop_customers": {"age_out_of_range": "age < 10 OR age > 100"},
    "shop_products": {"cost_above_price": "cost > unit_price"},
    "order_lines": {"zero_price_lines": "unit_price <= 0", "return_lines": "quantity < 0",
                    "discount_out_of_range": "discount < 0 OR discount > 1"},
    "product_reviews": {"rating_out_of_range": "rating < 1 OR rating > 5"},
}


def _table_audit_sql(name: str) -> str:
    parts = [
        f"SELECT '{name}' AS section, 'rows' AS metric, COUNT(*) AS value FROM {name}",
        f"SELECT '{name}', 'columns', (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{name}')",
        f"SELECT '{name}', 'exact_duplicate_rows', "
        f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))",
    ]
    parts += [f"SELECT '{name}', 'missing_{c}', n FROM (SELECT COUNT(*) - COUNT(\"{c}\") AS n FROM {name}) WHERE n > 0"
              for c in SCHEMAS[name].fieldNames()]
    parts += [f"SELECT '{name}', '{metric}', COUNT(*) FILTER (WHERE {cond}) FROM {name}"
              for metric, cond in _TABLE_CHECKS_SQL.get(name, {}).items()]
    return "\nUNION ALL ".join(parts)


DATA_AUDIT_SQL = "SELECT section, metric, CAST(value AS BIGINT) AS value FROM (\n" + "\nUNION ALL ".join([
    *[_table_audit_sql(name) for name in ALL_TABLES],
    "SELECT 'shop_customers', 'duplicate_emails', COUNT(*) - COUNT(DISTINCT lower(trim(email))) "
    "FROM shop_customers WHERE email IS NOT NULL",
    f"SELECT 'shop_products', 'unit_price_outliers', COUNT(*) FROM ({quality.IQR_PRICE_OUTLIERS_SQL})",
    f"SELECT 'order_lines', 'duplicate_lines', COALESCE(SUM(surplus), 0) FROM ({quality.DUPLICATE_ORDER_LINES_SQL})",
    f"SELECT 'integrity', check_name, orphans FROM ({quality.REFERENTIAL_INTEGRITY_SQL})",
    *[f"SELECT '{section}', '{metric}', {metric} FROM ({quality.RAW_EXPORT_AUDIT_SQL})"
      for section, metric in (("legacy_contacts", "missing_email"), ("legacy_contacts", "blank_rows"),
                              ("legacy_contacts", "likely_test_rows"), ("supplier_catalog", "skus_not_in_products"))],
]) + "\n)"
