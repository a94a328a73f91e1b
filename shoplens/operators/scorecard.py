"""One row per product: what it sold, what came back, what it earned and how customers rate it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.revenue import completed_orders, line_value


def product_scorecard(products: DataFrame, orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Units sold and returned, net revenue, gross profit, reviews and mean valid rating of every product.

    Sales are the lines of completed orders, returns included; products without
    any have zeros. Profit is unknown where the cost is. Lines and reviews are
    each summed per product before they meet, so neither multiplies the other.
    """
    n = F.col("quantity")
    sales = lines.join(completed_orders(orders).select("order_id"), "order_id").groupBy("product_id").agg(
        F.sum(F.when(n > 0, n)).alias("_sold"), F.sum(F.when(n < 0, -n)).alias("_returned"), F.sum(line_value()).alias("_net"))
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    rated = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("_reviews"), F.avg(valid).alias("mean_rating"))
    sold, returned, net = (F.coalesce(c, F.lit(0)) for c in ("_sold", "_returned", "_net"))
    return products.join(sales, "product_id", "left").join(rated, "product_id", "left").select(
        "product_id", "name", "category", sold.alias("units_sold"), returned.alias("units_returned"),
        net.cast("double").alias("net_revenue"),
        (net - F.col("cost") * (sold - returned)).cast("double").alias("gross_profit"),
        F.coalesce("_reviews", F.lit(0)).alias("reviews"), "mean_rating")


# DuckDB form over the stored tables, used to test the job.
PRODUCT_SCORECARD_SQL = """
SELECT p.product_id, p.name, p.category,
       CAST(COALESCE(s.sold, 0) AS BIGINT) AS units_sold, CAST(COALESCE(s.back, 0) AS BIGINT) AS units_returned,
       CAST(COALESCE(s.net, 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(s.net, 0) - p.cost * (COALESCE(s.sold, 0) - COALESCE(s.back, 0)) AS DOUBLE) AS gross_profit,
       COALESCE(r.n, 0) AS reviews, r.mean_rating
FROM shop_products p
LEFT JOIN (
  SELECT l.product_id, SUM(quantity) FILTER (WHERE quantity > 0) AS sold, -SUM(quantity) FILTER (WHERE quantity < 0) AS back,
         SUM(quantity * unit_price * (1 - discount)) AS net
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id WHERE o.status = 'completed' GROUP BY 1
) s ON s.product_id = p.product_id
LEFT JOIN (
  SELECT product_id, COUNT(*) AS n, AVG(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
  FROM product_reviews GROUP BY 1
) r ON r.product_id = p.product_id
"""
