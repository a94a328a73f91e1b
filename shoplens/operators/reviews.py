"""Product reviews: how many there are and how good, by category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label


def review_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and mean valid rating (1 to 5) per product category and month; unknown products drop out.

    Reviews are counted per product and month first, map-side, so that a
    product with very many of them adds few rows to the join.
    """
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    per_product = reviews.groupBy("product_id", month_label("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(valid).alias("_sum"), F.count(valid).alias("_rated"))
    rated = F.sum("_rated")
    return per_product.join(products.select("product_id", "category"), "product_id").groupBy("category", "month").agg(
        F.sum("_n").alias("reviews"), (F.sum("_sum") / F.when(rated > 0, rated)).alias("mean_rating"))


# DuckDB form over the stored tables, used to test the job.
REVIEW_SUMMARY_SQL = """
SELECT p.category, strftime(r.review_date, '%Y-%m') AS month, COUNT(*) AS reviews,
       AVG(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS mean_rating
FROM product_reviews r JOIN shop_products p ON p.product_id = r.product_id
GROUP BY 1, 2
"""
