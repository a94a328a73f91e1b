"""Data quality checks: range breaks, suspect lines, outliers, duplicates and broken references.

Reference checks are anti/outer joins on the foreign key; a NULL reference is
an orphan because it matches nothing. Quantile fences use the exact,
distributed percentiles of the ranking module.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import contains_token, norm_email
from shoplens.operators.ranking import attach_globals, exact_percentiles, global_rank

# Inclusive valid ranges; NULL never violates.
RATING_RANGE = (1, 5)
DISCOUNT_RANGE = (0, 1)
AGE_RANGE = (10, 100)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def out_of_range(c: str, lo: float, hi: float):
    return F.coalesce(~F.col(c).between(lo, hi), F.lit(False))


def range_violations(checks: Mapping[str, tuple[DataFrame, str, str, tuple[float, float]]]) -> DataFrame:
    """One row per offending row and rule: table, column, row key and the value as a double.

    checks maps a table name to (table, key column, checked column, (low, high)).
    """
    return _union([
        df.filter(out_of_range(col, lo, hi)).select(
            F.lit(name).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(key).cast("bigint").alias("row_key"),
            F.col(col).cast("double").alias("value"),
        )
        for name, (df, key, col, (lo, hi)) in checks.items()
    ])


def suspect_lines(lines: DataFrame) -> DataFrame:
    """Return lines (quantity < 0) and lines priced at zero or less, whatever the order status."""
    is_return = F.coalesce(F.col("quantity") < 0, F.lit(False))
    is_free = F.coalesce(F.col("unit_price") <= 0, F.lit(False))
    return lines.filter(is_return | is_free).select(
        "order_item_id", "order_id", "quantity", "unit_price",
        is_return.alias("is_return"), is_free.alias("is_free"),
    )


def negative_margin(products: DataFrame) -> DataFrame:
    """Products whose cost exceeds their unit price; NULL cost never qualifies."""
    return products.filter(F.col("cost") > F.col("unit_price")).select("product_id", "name", "unit_price", "cost")


def iqr_fences(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """One row: Q1, Q3 (linear interpolation) and the fences Q1 - k*IQR, Q3 + k*IQR."""
    q = exact_percentiles(df, col, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - k * iqr).alias("lower_bound"), (F.col("q3") + k * iqr).alias("upper_bound"))


def iqr_outliers(df: DataFrame, col: str, key: str, k: float = 3.0) -> DataFrame:
    """Rows strictly outside the IQR fences, with both bounds on every row."""
    fences = iqr_fences(df, col, k).select("lower_bound", "upper_bound")
    tagged = attach_globals(df.select(key, F.col(col).cast("double").alias(col)), fences)
    return tagged.filter((F.col(col) < F.col("lower_bound")) | (F.col(col) > F.col("upper_bound")))


def ntile_fences(df: DataFrame, col: str, key: str) -> DataFrame:
    """One row: a = highest value of tile 1 and b = lowest value of tile 3 of four equal-count tiles.

    Tiles are consecutive in value order, sizes differ by at most one and the
    larger tiles come first, as SQL's NTILE(4) makes them.
    """
    vals = df.filter(F.col(col).isNotNull()).select(key, col)
    n = vals.agg(F.count(F.lit(1)).alias("n"))
    sizes = n.select(
        (F.floor(F.col("n") / 4) + F.when(F.col("n") % 4 >= 1, 1).otherwise(0)).alias("s1"),
        (F.floor(F.col("n") / 4) + F.when(F.col("n") % 4 >= 2, 1).otherwise(0)).alias("s2"),
    )
    ranked = attach_globals(global_rank(vals, [F.col(col), F.col(key)], rank_col="_r"), sizes)
    return ranked.agg(
        F.max(F.when(F.col("_r") == F.col("s1"), F.col(col))).alias("a"),
        F.max(F.when(F.col("_r") == F.col("s1") + F.col("s2") + 1, F.col(col))).alias("b"),
    )


def ntile_outliers(df: DataFrame, col: str, key: str, k: int = 3) -> DataFrame:
    """Rows below a - k(b - a) or above b + k(b - a), all columns kept (see ntile_fences)."""
    f = ntile_fences(df, col, key)
    a, b = f.select("a").scalar(), f.select("b").scalar()
    spread = b - a
    return df.filter((F.col(col) < a - k * spread) | (F.col(col) > b + k * spread))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Groups of customers sharing a trimmed, lower-cased email (NULL is one group), with n and surplus."""
    return (
        customers.groupBy(norm_email("email").alias("email_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .withColumn("surplus", F.col("n") - 1)
    )


LINE_CONTENT = ("order_id", "product_id", "quantity", "unit_price", "discount")


def duplicate_lines(lines: DataFrame, cols: Sequence[str] = LINE_CONTENT) -> DataFrame:
    """Groups of lines equal in every content column (NULL equals NULL), with n and surplus."""
    return (
        lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .withColumn("surplus", F.col("n") - 1)
    )


def line_faults(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with `reasons`, the audit rules that it breaks (none: an empty list).

    A duplicate equals a line with a lower order_item_id in all other columns,
    NULL equal to NULL. NULL quantities and discounts and returns break no rule.
    """
    known_orders = orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    # The join has dealt the lines by order already, which serves the window as well.
    same = Window.partitionBy("order_id", "product_id", "quantity", "unit_price", "discount")
    judged = lines.join(known_orders, "order_id", "left").withColumn("_least", F.min("order_item_id").over(same))
    judged = judged.join(known_products, "product_id", "left")
    rules = {
        "unknown_order": F.col("_order").isNull(),
        "unknown_product": F.col("_product").isNull(),
        "zero_quantity": F.col("quantity") == 0,
        "free": F.col("unit_price") <= 0,
        "discount_out_of_range": (F.col("discount") < 0) | (F.col("discount") > 1),
        "duplicate": F.col("order_item_id") > F.col("_least"),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return judged.select(*lines.columns, reasons.alias("reasons"))


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose reference finds no parent; a NULL reference is an orphan."""
    keys = parent.select(F.col(pk).alias(fk)).distinct()
    return child.join(keys, fk, "left_anti").select(*child.columns)


def flag_missing(child: DataFrame, refs: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Add one boolean column per reference: True when the child's key finds no parent.

    refs maps a flag name to (parent, child key, parent key).
    """
    out = child
    for flag, (parent, fk, pk) in refs.items():
        keys = parent.select(F.col(pk).alias(fk)).distinct().withColumn(f"_{flag}", F.lit(True))
        out = out.join(keys, fk, "left").withColumn(flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")
    return out


def orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is missing, each once, with a flag per reason."""
    flagged = flag_missing(
        lines.select("order_item_id", "order_id", "product_id"),
        {"missing_order": (orders, "order_id", "order_id"), "missing_product": (products, "product_id", "product_id")},
    )
    return flagged.filter(F.col("missing_order") | F.col("missing_product")).select(
        "order_item_id", "order_id", "product_id", "missing_order", "missing_product"
    )


def orphan_reviews(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose customer or product is missing, each once, with a flag per reason."""
    flagged = flag_missing(
        reviews.select("review_id", "customer_id", "product_id"),
        {
            "missing_customer": (customers, "customer_id", "customer_id"),
            "missing_product": (products, "product_id", "product_id"),
        },
    )
    return flagged.filter(F.col("missing_customer") | F.col("missing_product")).select(
        "review_id", "customer_id", "product_id", "missing_customer", "missing_product"
    )


def referential_integrity(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                          reviews: DataFrame) -> DataFrame:
    """Orphan counts for the five foreign keys of the shop tables."""
    checks = {
        "orphan_orders_bad_customer": (orders, customers, "customer_id", "customer_id"),
        "orphan_order_items_bad_order": (lines, orders, "order_id", "order_id"),
        "orphan_order_items_bad_product": (lines, products, "product_id", "product_id"),
        "orphan_reviews_bad_customer": (reviews, customers, "customer_id", "customer_id"),
        "orphan_reviews_bad_product": (reviews, products, "product_id", "product_id"),
    }
    return _union([
        orphan_rows(child.select(fk), parent, fk, pk).agg(F.count(F.lit(1)).alias("orphans"))
        .select(F.lit(name).alias("check_name"), "orphans")
        for name, (child, parent, fk, pk) in checks.items()
    ])


LEGACY_TEXT = ("customer_name", "email_addr", "signup_dt", "home_city", "marketing_segment")


def legacy_flags(legacy: DataFrame) -> dict[str, F.Column]:
    """Raw-export conditions: missing email, blank row, likely test account."""
    blank = reduce(lambda a, b: a & b, [F.col(c).isNull() | (F.col(c) == "") for c in LEGACY_TEXT])
    missing_email = F.col("email_addr").isNull() | (F.regexp_replace("email_addr", r"(?U)\s", "") == "")
    test = contains_token("email_addr", "test") | contains_token("customer_name", "test")
    return {"missing_email": missing_email, "blank_rows": blank, "likely_test_rows": test}


def raw_export_audit(legacy: DataFrame, catalog: DataFrame, products: DataFrame) -> DataFrame:
    """One row auditing both raw exports before any cleaning."""
    flags = legacy_flags(legacy)
    leg = legacy.agg(
        F.count(F.lit(1)).alias("legacy_rows"),
        *[F.count_if(c).alias(n) for n, c in flags.items()],
    )
    unknown = orphan_rows(catalog.select("SKU"), products, "SKU", "product_id")
    cat = catalog.agg(F.count(F.lit(1)).alias("catalog_rows"))
    return attach_globals(
        attach_globals(leg, cat),
        unknown.agg(F.count(F.lit(1)).alias("skus_not_in_products")),
    ).select(
        "legacy_rows",
        F.lit(len(LEGACY_TEXT)).cast("int").alias("legacy_columns"),
        "missing_email", "blank_rows", "likely_test_rows",
        "catalog_rows",
        F.lit(len(catalog.columns)).cast("int").alias("catalog_columns"),
        "skus_not_in_products",
    )


# DuckDB forms of the checks over the stored tables, used to test the jobs.
RANGE_VIOLATIONS_SQL = """
SELECT 'product_reviews' AS table_name, 'rating' AS column_name, review_id AS row_key,
       CAST(rating AS DOUBLE) AS value FROM product_reviews WHERE rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'order_lines', 'discount', order_item_id, CAST(discount AS DOUBLE) FROM order_lines
WHERE discount NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'shop_customers', 'age', customer_id, CAST(age AS DOUBLE) FROM shop_customers WHERE age NOT BETWEEN 10 AND 100
"""

SUSPECT_LINES_SQL = """
SELECT order_item_id, order_id, quantity, unit_price,
       COALESCE(quantity < 0, FALSE) AS is_return, COALESCE(unit_price <= 0, FALSE) AS is_free
FROM order_lines WHERE quantity < 0 OR unit_price <= 0
"""

NEGATIVE_MARGIN_SQL = """
SELECT product_id, name, unit_price, cost FROM shop_products WHERE cost > unit_price
"""

IQR_PRICE_OUTLIERS_SQL = """
WITH q AS (
  SELECT quantile_cont(unit_price::DOUBLE, 0.25) AS q1, quantile_cont(unit_price::DOUBLE, 0.75) AS q3
  FROM shop_products
), f AS (SELECT q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound FROM q)
SELECT p.product_id, p.unit_price::DOUBLE AS unit_price, f.lower_bound, f.upper_bound
FROM shop_products p, f
WHERE p.unit_price::DOUBLE < f.lower_bound OR p.unit_price::DOUBLE > f.upper_bound
"""

DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_key, COUNT(*) AS n, COUNT(*) - 1 AS surplus
FROM shop_customers GROUP BY 1 HAVING COUNT(*) >= 2
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, quantity, unit_price, discount, COUNT(*) AS n, COUNT(*) - 1 AS surplus
FROM order_lines GROUP BY ALL HAVING COUNT(*) >= 2
"""

ORPHAN_ORDERS_SQL = """
SELECT o.* FROM shop_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shop_customers)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id) AS missing_product
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
"""

ORPHAN_REVIEWS_SQL = """
SELECT r.review_id, r.customer_id, r.product_id,
       NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = r.customer_id) AS missing_customer,
       NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = r.product_id) AS missing_product
FROM product_reviews r
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = r.customer_id)
   OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = r.product_id)
"""

REFERENTIAL_INTEGRITY_SQL = """
SELECT 'orphan_orders_bad_customer' AS check_name,
       (SELECT COUNT(*) FROM shop_orders o WHERE NOT EXISTS
          (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS orphans
UNION ALL SELECT 'orphan_order_items_bad_order',
       (SELECT COUNT(*) FROM order_lines l WHERE NOT EXISTS
          (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
UNION ALL SELECT 'orphan_order_items_bad_product',
       (SELECT COUNT(*) FROM order_lines l WHERE NOT EXISTS
          (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id))
UNION ALL SELECT 'orphan_reviews_bad_customer',
       (SELECT COUNT(*) FROM product_reviews r WHERE NOT EXISTS
          (SELECT 1 FROM shop_customers c WHERE c.customer_id = r.customer_id))
UNION ALL SELECT 'orphan_reviews_bad_product',
       (SELECT COUNT(*) FROM product_reviews r WHERE NOT EXISTS
          (SELECT 1 FROM shop_products p WHERE p.product_id = r.product_id))
"""

RAW_EXPORT_AUDIT_SQL = """
SELECT
  (SELECT COUNT(*) FROM legacy_contacts) AS legacy_rows,
  5 AS legacy_columns,
  (SELECT COUNT(*) FROM legacy_contacts
    WHERE email_addr IS NULL OR regexp_replace(email_addr, '\\s', '', 'g') = '') AS missing_email,
  (SELECT COUNT(*) FROM legacy_contacts
    WHERE COALESCE(customer_name, '') = '' AND COALESCE(email_addr, '') = '' AND COALESCE(signup_dt, '') = ''
      AND COALESCE(home_city, '') = '' AND COALESCE(marketing_segment, '') = '') AS blank_rows,
  (SELECT COUNT(*) FROM legacy_contacts
    WHERE COALESCE(lower(email_addr) LIKE '%test%', FALSE)
       OR COALESCE(lower(customer_name) LIKE '%test%', FALSE)) AS likely_test_rows,
  (SELECT COUNT(*) FROM supplier_catalog) AS catalog_rows,
  6 AS catalog_columns,
  (SELECT COUNT(*) FROM supplier_catalog s
    WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = s.SKU)) AS skus_not_in_products
"""

ORDER_LINE_QUARANTINE_SQL = """
WITH j AS (
  SELECT *, MIN(order_item_id) OVER (PARTITION BY order_id, product_id, quantity, unit_price, discount) AS least
  FROM order_lines
),
r AS (
  SELECT * EXCLUDE (least), list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = j.order_id) THEN 'unknown_order' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = j.product_id) THEN 'unknown_product' END,
    CASE WHEN quantity = 0 THEN 'zero_quantity' END,
    CASE WHEN unit_price <= 0 THEN 'free' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'discount_out_of_range' END,
    CASE WHEN order_item_id > least THEN 'duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM j
)
SELECT * FROM r WHERE len(reasons) > 0
"""
