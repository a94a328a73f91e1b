"""Order value and revenue breakdowns.

Money stays an exact decimal through every sum and is cast to double only in
the output, so totals do not depend on row order or partitioning.

Plans aggregate order lines per order (or per order and category) before
joining them to the order headers: the partial aggregate shrinks the largest
table map-side, and its output is already partitioned by order_id, which the
following sort-merge join on order_id reuses without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import exact_mean

COMPLETED = "completed"

# Scale of an exact line value: price (2 places) times the discounted share (2 places).
LINE_VALUE_SCALE = 4


def line_value() -> Column:
    """quantity * unit_price * (1 - discount) as an exact decimal; NULL if any operand is NULL."""
    return F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))


def completed_orders(orders: DataFrame, status: str | None = COMPLETED) -> DataFrame:
    return orders if status is None else orders.filter(F.col("status") == status)


def purchase_lines(orders: DataFrame, lines: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Lines of completed orders with positive quantity, with the order's customer and date.

    line_value is the exact decimal line value. Repeated lines and orders without
    a customer stay; callers that need a customer filter on it.
    """
    heads = completed_orders(orders, status).select("order_id", "customer_id", "order_date")
    kept = lines.filter(F.col("quantity") > 0).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    return kept.join(heads, "order_id").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        line_value().alias("line_value"),
    )


def order_totals(purchases: DataFrame) -> DataFrame:
    """Per customer and order: the order date and summed line value (0 when every value is NULL)."""
    return (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.coalesce(F.sum("line_value"), F.lit(0)).alias("order_value"),
        )
    )


def _order_sums(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Exact value and line count per order (and extra keys), before any join."""
    return lines.groupBy("order_id", *extra).agg(
        F.sum(line_value()).alias("value"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products with their category (the product table is small and stays broadcastable)."""
    return lines.join(products.select("product_id", "category"), "product_id")


def monthly_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame | None = None,
                    by_category: bool = False) -> DataFrame:
    """Net revenue (returns subtract) and distinct completed orders per month.

    With by_category, lines are first joined to products (unknown products drop
    out) and the breakdown is per (category, month). revenue is the exact sum,
    cast to double.
    """
    keys: list[str] = []
    src = lines
    if by_category:
        src = _with_category(lines, products)
        keys = ["category"]
    per_order = _order_sums(src, keys)
    heads = completed_orders(orders).select("order_id", month_label("order_date").alias("month"))
    joined = per_order.join(heads, "order_id")
    return joined.groupBy(*keys, "month").agg(
        F.sum("value").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def category_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue and distinct completed orders per product category."""
    per_order = _order_sums(_with_category(lines, products), ["category"])
    heads = completed_orders(orders).select("order_id")
    return (
        per_order.join(heads, "order_id")
        .groupBy("category")
        .agg(F.sum("value").cast("double").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def aov_by_payment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed orders with lines, and their mean net total (2 places, half away from zero), per payment method."""
    per_order = _order_sums(lines)
    heads = completed_orders(orders).select("order_id", "payment_method")
    grouped = per_order.join(heads, "order_id").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("_sum"),
        F.count("value").alias("_n"),
    )
    return grouped.select(
        "payment_method",
        "orders",
        exact_mean("_sum", "_n", LINE_VALUE_SCALE, 2, mode="up").alias("avg_order_value"),
    )


def customer_spend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net spend (exact) and distinct completed orders with lines, per customer id of the order."""
    per_order = _order_sums(lines)
    heads = completed_orders(orders).filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        per_order.join(heads, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("value").alias("spend"), F.count(F.lit(1)).alias("orders"))
    )


def top_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 20) -> DataFrame:
    """The n shop customers with the highest net spend on completed orders, ties by lower id."""
    spend = customer_spend(orders, lines)
    known = customers.select("customer_id", "name", "email")
    return (
        spend.join(known, "customer_id")
        .select("customer_id", "name", "email", F.col("spend").cast("double").alias("spend"), "orders")
        .orderBy(F.col("spend").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
    )


def trim_boundary_periods(series: DataFrame, by: Sequence[str] = (), period: str = "month",
                          keep_short: bool = False) -> DataFrame:
    """Drop the first and last observed period of each series, taken as partial.

    With keep_short, a series of two or fewer periods is kept whole instead of
    being trimmed away.
    """
    # A series has one row per period, so a window holds few rows, and the series is computed once.
    own = Window.partitionBy(*by)
    joined = series.withColumns({
        "_first": F.min(period).over(own), "_last": F.max(period).over(own), "_n": F.count(F.lit(1)).over(own)})
    inner = (F.col(period) != F.col("_first")) & (F.col(period) != F.col("_last"))
    keep = (inner | (F.col("_n") <= 2)) if keep_short else inner
    return joined.filter(keep).drop("_first", "_last", "_n")


# DuckDB forms of the revenue queries over the stored tables, used to test the jobs.
MONTHLY_REVENUE_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DOUBLE) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DOUBLE) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
WHERE o.status = 'completed'
GROUP BY 1, 2
"""

CATEGORY_REVENUE_SQL = """
SELECT p.category,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DOUBLE) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
JOIN shop_products p ON l.product_id = p.product_id
WHERE o.status = 'completed'
GROUP BY 1
"""

AOV_BY_PAYMENT_SQL = """
WITH t AS (
  SELECT o.order_id, o.payment_method,
         SUM(l.quantity * l.unit_price * (1 - l.discount)) AS total
  FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
  WHERE o.status = 'completed'
  GROUP BY 1, 2
)
SELECT payment_method, COUNT(*) AS orders,
       CAST(ROUND(SUM(total) / COUNT(total), 2) AS DOUBLE) AS avg_order_value
FROM t GROUP BY 1
"""

TOP_CUSTOMERS_SQL = """
WITH t AS (
  SELECT o.customer_id, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS spend,
         COUNT(DISTINCT o.order_id) AS orders
  FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
  WHERE o.status = 'completed'
  GROUP BY 1
)
SELECT c.customer_id, c.name, c.email, CAST(t.spend AS DOUBLE) AS spend, t.orders
FROM t JOIN shop_customers c ON c.customer_id = t.customer_id
ORDER BY t.spend DESC NULLS LAST, c.customer_id
LIMIT 20
"""

PURCHASE_LINES_SQL = """
SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity,
       l.unit_price, l.discount,
       CAST(l.quantity * l.unit_price * (1 - l.discount) AS DOUBLE) AS line_value
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.status = 'completed' AND l.quantity > 0
"""

ORDER_TOTALS_SQL = """
SELECT o.customer_id, o.order_id, MAX(o.order_date) AS order_date,
       CAST(COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)), 0) AS DOUBLE) AS order_value
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.status = 'completed' AND l.quantity > 0 AND o.customer_id IS NOT NULL
GROUP BY 1, 2
"""

TRIMMED_MONTHLY_REVENUE_SQL = """
WITH m AS (""" + MONTHLY_REVENUE_SQL + """)
SELECT month, revenue FROM m
WHERE month > (SELECT MIN(month) FROM m) AND month < (SELECT MAX(month) FROM m)
"""
