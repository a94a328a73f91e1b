"""How long customers wait until their next order, by segment.

Customers who haven't ordered again yet are counted for as long as they have
been watched (the Kaplan-Meier estimate), so recent orders don't look like lost
customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import whole_days
from shoplens.operators.ranking import attach_globals


def reorder_curves(totals: DataFrame, segments: DataFrame, reference: DataFrame) -> DataFrame:
    """Per segment and day: waits at least that long, those that ended then, and the share of customers back by then.

    `totals` has one row per order, `segments` a segment for each customer, and
    `reference` the one date up to which open waits run. Days on which no wait
    of the segment ended have no row.
    """
    placed = totals.select("customer_id", "order_id", "order_date").join(segments.select("customer_id", "segment"), "customer_id")
    following = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    waits = attach_globals(placed.withColumn("_next", F.lead("order_date").over(following)), reference.select("ref_date"))
    lengths = waits.groupBy("segment", whole_days("order_date", F.coalesce("_next", "ref_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("_waits"), F.count("_next").alias("reordered"))
    # From here on there is one row for each segment and length.
    longer = Window.partitionBy("segment").orderBy(F.desc("day"))
    ended = lengths.withColumn("waiting", F.sum("_waits").over(longer)).filter("reordered > 0")
    upto = Window.partitionBy("segment").orderBy("day")
    still_away = F.product(1 - F.col("reordered") / F.col("waiting")).over(upto)
    return ended.select("segment", "day", "waiting", "reordered", (1 - still_away).alias("returned_share"))


# DuckDB form over a table `segments` (customer_id, segment) besides the stored ones, used to test the job.
REORDER_CURVES_SQL = """
WITH p AS (
  SELECT DISTINCT o.customer_id, o.order_id, o.order_date FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'completed' AND l.quantity > 0
),
w AS (
  SELECT s.segment, LEAD(order_date) OVER (PARTITION BY p.customer_id ORDER BY order_date, order_id) AS next, order_date,
         (SELECT MAX(order_date) + INTERVAL 1 DAY FROM p) AS ref
  FROM p JOIN segments s ON s.customer_id = p.customer_id
),
d AS (
  SELECT segment, next IS NOT NULL AS ended,
         CAST(floor(datediff('microsecond', order_date, COALESCE(next, ref)) / 86400000000.0) AS BIGINT) AS day
  FROM w
),
k AS (
  SELECT e.segment, e.day, COUNT(*) AS reordered,
         (SELECT COUNT(*) FROM d WHERE d.segment = e.segment AND d.day >= e.day) AS waiting
  FROM d e WHERE e.ended GROUP BY 1, 2
)
SELECT segment, day, waiting, reordered,
       1 - product(1 - reordered / waiting) OVER (PARTITION BY segment ORDER BY day) AS returned_share
FROM k
"""
