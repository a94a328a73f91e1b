"""Supplier catalog cleaning and reconciliation against the shop's products.

The product table is a reference table of bounded size; joins to it are left
to Catalyst, which broadcasts it from its file size when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio_round, round_even
from shoplens.functions.text import strip_ws
from shoplens.operators.ranking import attach_globals

PRICE_TOLERANCE_CENTS = 1


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Shop column names; names and departments stripped; price to whole cents (ties to even)."""
    return catalog.select(
        F.col("SKU").alias("product_id"),
        strip_ws("item_name").alias("name"),
        strip_ws("dept").alias("category"),
        round_even("list_price_usd", 2).alias("unit_price"),
        F.col("supplier_cost").alias("cost"),
        F.col("in_stock_units").alias("stock_units"),
    )


def price_comparison(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog price against shop price for shared ids; the difference is exact to the cent."""
    db = products.select("product_id", F.col("unit_price").alias("_db"))
    cents = (F.rint(F.col("unit_price") * 100) - F.col("_db") * 100).cast("bigint")
    return cleaned.join(db, "product_id").select(
        "product_id", "name", "category",
        F.col("unit_price").alias("catalog_price"),
        F.col("_db").cast("double").alias("db_price"),
        "cost", "stock_units",
        (cents / F.lit(100.0)).alias("price_diff"),
        (F.abs(cents) > PRICE_TOLERANCE_CENTS).alias("mismatch"),
    )


def supplier_only_skus(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct catalog SKUs that are not product ids (EXCEPT DISTINCT)."""
    return catalog.select(F.col("SKU").alias("product_id")).subtract(products.select("product_id"))


def overlapping_skus(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ids present both as SKUs and as product ids (INTERSECT DISTINCT)."""
    return catalog.select(F.col("SKU").alias("product_id")).intersect(products.select("product_id"))


def catalog_reconciliation(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """One row: raw rows, supplier-only and shared SKUs, mismatches and mean absolute gaps."""
    comp = price_comparison(clean_catalog(catalog), products)
    cents = F.abs(F.rint(F.col("price_diff") * 100)).cast("bigint")
    stats = comp.agg(
        F.count_if("mismatch").alias("price_mismatches"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents).alias("_c"),
        F.count_if("mismatch").alias("_nm"),
        F.sum(F.when(F.col("mismatch"), cents)).alias("_cm"),
    )
    out = catalog.agg(F.count(F.lit(1)).alias("rows_raw"))
    out = attach_globals(out, supplier_only_skus(catalog, products).agg(F.count(F.lit(1)).alias("supplier_only_skus")))
    out = attach_globals(out, overlapping_skus(catalog, products).agg(F.count(F.lit(1)).alias("overlapping_skus")))
    out = attach_globals(out, stats)
    return out.select(
        "rows_raw", "supplier_only_skus", "overlapping_skus", "price_mismatches",
        F.when(F.col("overlapping_skus") > 0, F.col("price_mismatches") / F.col("overlapping_skus")).alias(
            "mismatch_share"),
        ratio_round("_c", F.col("_n") * 100, 2).alias("mean_abs_diff_all"),
        ratio_round("_cm", F.col("_nm") * 100, 2).alias("mean_abs_diff_mismatched"),
    )


# DuckDB forms over the stored tables, used to test the jobs.
SUPPLIER_CATALOG_CLEANING_SQL = """
SELECT SKU AS product_id, trim(item_name) AS name, trim(dept) AS category,
       round_even(list_price_usd * 100, 0) / 100 AS unit_price, supplier_cost AS cost, in_stock_units AS stock_units
FROM supplier_catalog
"""

CATALOG_PRICE_COMPARISON_SQL = f"""
WITH c AS ({SUPPLIER_CATALOG_CLEANING_SQL})
SELECT c.product_id, c.name, c.category, c.unit_price AS catalog_price, p.unit_price::DOUBLE AS db_price,
       c.cost, c.stock_units,
       (round_even(c.unit_price * 100, 0) - p.unit_price * 100)::BIGINT / 100.0 AS price_diff,
       abs((round_even(c.unit_price * 100, 0) - p.unit_price * 100)::BIGINT) > 1 AS mismatch
FROM c JOIN shop_products p ON p.product_id = c.product_id
"""

SUPPLIER_ONLY_SKUS_SQL = """
SELECT SKU AS product_id FROM supplier_catalog EXCEPT SELECT product_id FROM shop_products
"""

OVERLAPPING_SKUS_SQL = """
SELECT SKU AS product_id FROM supplier_catalog INTERSECT SELECT product_id FROM shop_products
"""

CATALOG_RECONCILIATION_SQL = f"""
WITH cmp AS ({CATALOG_PRICE_COMPARISON_SQL}),
o AS (SELECT COUNT(*) AS n FROM ({OVERLAPPING_SKUS_SQL}))
SELECT (SELECT COUNT(*) FROM supplier_catalog) AS rows_raw,
       (SELECT COUNT(*) FROM ({SUPPLIER_ONLY_SKUS_SQL})) AS supplier_only_skus,
       (SELECT n FROM o) AS overlapping_skus,
       (SELECT COUNT(*) FROM cmp WHERE mismatch) AS price_mismatches,
       CASE WHEN (SELECT n FROM o) > 0 THEN (SELECT COUNT(*) FROM cmp WHERE mismatch) / (SELECT n FROM o) END
         AS mismatch_share,
       (SELECT round_even(AVG(abs(price_diff)) * 100, 0) / 100 FROM cmp) AS mean_abs_diff_all,
       (SELECT round_even(AVG(abs(price_diff)) * 100, 0) / 100 FROM cmp WHERE mismatch) AS mean_abs_diff_mismatched
"""
