"""The cleaned order-line export, the order mix, and the distribution charts' bin counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_exact
from shoplens.operators.ranking import (
    attach_globals,
    equal_width_histogram,
    equal_width_histogram_sql,
    exact_percentiles,
    materialize,
)
from shoplens.operators.revenue import COMPLETED, line_value


def clean_orders(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One enriched row per kept order line.

    Lines join their order (inner) and product (left). Lines without an order,
    customer or product id, or with quantity exactly 0, are dropped; a NULL
    quantity stays. line_value is rounded to cents, ties to even, from the exact value.
    """
    heads = orders.filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "status", "payment_method")
    names = products.select("product_id", F.col("name").alias("product_name"), "category")
    kept = lines.filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & ~F.col("quantity").eqNullSafe(0)
    )
    joined = kept.join(heads, "order_id").join(names, "product_id", "left")
    return joined.select(
        "order_item_id", "order_id", "customer_id", "order_date", "status", "payment_method", "product_id",
        "product_name", "category", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        round_exact(line_value(), 2).alias("line_value"),
        F.when(F.col("status") == COMPLETED, 1).otherwise(0).cast("int").alias("is_completed"),
        F.when(F.col("quantity") < 0, 1).otherwise(0).cast("int").alias("is_return"),
    )


def order_mix(clean: DataFrame) -> DataFrame:
    """Orders and share of orders per status and per payment method, each order counted once."""
    heads = clean.select("order_id", "status", "payment_method").dropDuplicates(["order_id"])
    total = heads.agg(F.count(F.lit(1)).alias("_total"))
    parts = [
        heads.groupBy(F.col(dim).alias("value")).agg(F.count(F.lit(1)).alias("orders"))
        .select(F.lit(dim).alias("dimension"), "value", "orders")
        for dim in ("status", "payment_method")
    ]
    mix = reduce(lambda a, b: a.unionByName(b), parts)
    return attach_globals(mix, total).select(
        "dimension", "value", "orders", (F.col("orders") / F.col("_total")).alias("share"))


def distribution_histograms(customers: DataFrame, clean: DataFrame, age_bins: int = 25, value_bins: int = 40,
                            discount_bins: int = 20, clip_quantile: float = 0.99) -> DataFrame:
    """Bin counts behind the age, clipped line value and discount charts.

    The two order-line measures are checkpointed once: the percentile jobs and
    both histograms (bounds, then bins) read them instead of rebuilding the export.
    """
    clean = materialize(clean.select("line_value", "discount"))
    p = exact_percentiles(clean, "line_value", [clip_quantile], names=["_cap"])
    values = attach_globals(clean.filter(F.col("line_value").isNotNull()).select("line_value"), p)
    clipped = values.select(F.least(F.col("line_value"), F.col("_cap")).alias("v"))
    parts = [
        equal_width_histogram(customers.select(F.col("age").alias("v")), "v", age_bins).withColumn(
            "measure", F.lit("age")),
        equal_width_histogram(clipped, "v", value_bins).withColumn("measure", F.lit("line_value")),
        equal_width_histogram(clean.select(F.col("discount").alias("v")), "v", discount_bins).withColumn(
            "measure", F.lit("discount")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).select("measure", "bin", "lower", "upper", "n")


# DuckDB forms over the stored tables, used to test the jobs.
CLEAN_ORDER_EXPORT_SQL = """
SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, o.status, o.payment_method, l.product_id,
       p.name AS product_name, p.category, l.quantity, l.unit_price::DOUBLE AS unit_price,
       l.discount::DOUBLE AS discount,
       round_even(l.quantity * l.unit_price * (1 - l.discount), 2)::DOUBLE AS line_value,
       CASE WHEN o.status = 'completed' THEN 1 ELSE 0 END AS is_completed,
       CASE WHEN l.quantity < 0 THEN 1 ELSE 0 END AS is_return
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN shop_products p ON p.product_id = l.product_id
WHERE o.customer_id IS NOT NULL AND l.product_id IS NOT NULL AND l.quantity IS DISTINCT FROM 0
"""

ORDER_MIX_SQL = f"""
WITH c AS ({CLEAN_ORDER_EXPORT_SQL}),
h AS (SELECT DISTINCT order_id, status, payment_method FROM c),
t AS (SELECT COUNT(*) AS n FROM h)
SELECT 'status' AS dimension, status AS value, COUNT(*) AS orders, COUNT(*) / (SELECT n FROM t) AS share
FROM h GROUP BY 2
UNION ALL
SELECT 'payment_method', payment_method, COUNT(*), COUNT(*) / (SELECT n FROM t) FROM h GROUP BY 2
"""

# Line values above their 99th percentile (interpolated between order statistics, NumPy's way) take its value.
_CLIPPED_LINE_VALUES_SQL = f"""
WITH c AS (SELECT line_value AS x FROM ({CLEAN_ORDER_EXPORT_SQL}) WHERE line_value IS NOT NULL),
r AS (SELECT x, ROW_NUMBER() OVER (ORDER BY x) AS rn, COUNT(*) OVER () AS n FROM c),
q AS (SELECT (MAX(n) - 1) * 0.99::DOUBLE AS h FROM r),
e AS (SELECT q.h - floor(q.h) AS f, MAX(CASE WHEN r.rn = floor(q.h) + 1 THEN r.x END) AS lo,
             MAX(CASE WHEN r.rn = ceil(q.h) + 1 THEN r.x END) AS hi
      FROM q, r GROUP BY q.h),
cap AS (SELECT CASE WHEN f < 0.5 THEN lo + (hi - lo) * f ELSE hi - (hi - lo) * (1 - f) END AS cap FROM e)
SELECT least(c.x, cap.cap) AS x FROM c, cap
"""

DISTRIBUTION_HISTOGRAMS_SQL = f"""
SELECT 'age' AS measure, * FROM ({equal_width_histogram_sql("SELECT age AS x FROM shop_customers", 25)})
UNION ALL
SELECT 'line_value', * FROM ({equal_width_histogram_sql(_CLIPPED_LINE_VALUES_SQL, 40)})
UNION ALL
SELECT 'discount', * FROM ({equal_width_histogram_sql(f"SELECT discount AS x FROM ({CLEAN_ORDER_EXPORT_SQL})", 20)})
"""
