"""Price periods of products, rebuilt from the prices charged.

Lines are counted per product, day and price first, so a product in a tenth of
all lines is a few rows a day from there on. A line finds its period through
its day, by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def priced_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines with a positive price and a known order, whatever its status, with the day of the order."""
    days = orders.select("order_id", F.to_date("order_date").alias("day"))
    return lines.filter("unit_price > 0").join(days, "order_id")


def daily_prices(priced: DataFrame) -> DataFrame:
    """Per product and day: the most frequent price (of equally frequent ones the lowest) and the start of its period.

    A period is a run of days with the same price; days without lines don't end it.
    """
    counts = priced.groupBy("product_id", "day", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    days = counts.groupBy("product_id", "day").agg(
        F.sum("_n").alias("lines"), F.max(F.struct("_n", (-F.col("unit_price")).alias("_low"), "unit_price")).alias("_usual"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    price = F.col("_usual.unit_price")
    days = days.select("product_id", "day", "lines", (F.col("lines") - F.col("_usual._n")).alias("off_price_lines"), price.alias("price"))
    starts = F.when(~F.col("price").eqNullSafe(F.lag("price").over(by_day)), F.col("day"))
    return days.withColumn("_start", starts).withColumn("valid_from", F.last("_start", ignorenulls=True).over(by_day)).drop("_start")


def price_periods(daily: DataFrame) -> DataFrame:
    """One row per product and period, with its lines and those charged another price; the last period has no end."""
    periods = daily.groupBy("product_id", "valid_from", "price").agg(
        F.sum("lines").alias("lines"), F.sum("off_price_lines").alias("off_price_lines"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "lines", "off_price_lines")


def lines_with_periods(priced: DataFrame, daily: DataFrame) -> DataFrame:
    """Every priced line with the start and the price of the period it falls in."""
    return priced.join(daily.select("product_id", "day", "valid_from", "price"), ["product_id", "day"])


# DuckDB form over the stored tables, used to test the job.
PRICE_HISTORY_SQL = """
WITH u AS (
  SELECT l.product_id, CAST(o.order_date AS DATE) AS day, l.unit_price
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id WHERE l.unit_price > 0
),
d AS (
  SELECT product_id, day, unit_price AS price FROM u GROUP BY 1, 2, 3
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, day ORDER BY COUNT(*) DESC, unit_price) = 1
),
c AS (SELECT *, COALESCE(price <> LAG(price) OVER (PARTITION BY product_id ORDER BY day), true) AS starts FROM d),
p AS (
  SELECT product_id, day AS valid_from, price,
         LEAD(day) OVER (PARTITION BY product_id ORDER BY day) - INTERVAL 1 DAY AS valid_to
  FROM c WHERE starts
)
SELECT p.product_id, p.valid_from, CAST(p.valid_to AS DATE) AS valid_to, p.price, COUNT(*) AS lines,
       COUNT(*) FILTER (u.unit_price <> p.price) AS off_price_lines
FROM p JOIN u ON u.product_id = p.product_id AND u.day >= p.valid_from AND (p.valid_to IS NULL OR u.day <= p.valid_to)
GROUP BY 1, 2, 3, 4
"""
