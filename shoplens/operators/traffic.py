"""Web traffic: sessions per month and channel, each session counted once.

The visit log delivers some sessions twice, always as identical rows, so a
distinct over the whole row counts every session once. That distinct groups
on plain columns with an empty buffer, so Spark runs it as a hash aggregate
(no sort) shuffled by the row. The count per (month, channel) that follows
has a handful of groups and is evaluated partially in every task before its
shuffle, so a channel that carries most of the traffic never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import ratio_round
from shoplens.operators.revenue import completed_orders, line_value

VISIT_FIELDS = ("started_at", "channel", "customer_id", "duration_s", "page_views")


def distinct_sessions(visits: DataFrame) -> DataFrame:
    """One row per delivered session: identical copies collapse to one."""
    return visits.select("session_id", *VISIT_FIELDS).distinct()


def visit_sessions(visits: DataFrame) -> DataFrame:
    """Sessions, sessions of known customers, page views and mean page views and duration per month and channel.

    A NULL channel is its own group. Means are exact ratios rounded to 2 places,
    ties to even; the mean duration skips NULL durations and is NULL when none is known.
    """
    sessions = distinct_sessions(visits)
    g = sessions.groupBy(month_label("started_at").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("customer_id").alias("known_customer_sessions"),
        F.sum("page_views").cast("bigint").alias("page_views"),
        F.sum("duration_s").alias("_dur"),
        F.count("duration_s").alias("_dur_n"),
    )
    return g.select(
        "month",
        "channel",
        "sessions",
        "known_customer_sessions",
        "page_views",
        ratio_round("page_views", "sessions", 2).alias("avg_page_views"),
        ratio_round("_dur", "_dur_n", 2).alias("avg_duration_s"),
    )


def attribute_orders(orders: DataFrame, lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Every completed order with the customer's last visit up to then, and its exact net value (0 without lines).

    Of visits starting together the higher session_id counts. Orders and visits
    of a customer meet month by month, so that a busy customer is spread over
    tasks; where a month has no earlier visit, the last one of the months before
    is carried over. Orders without a customer have no visit.
    """
    seen = visits.filter(F.col("customer_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "customer_id", F.col("started_at").alias("_at"), F.struct("started_at", "session_id", "channel").alias("_visit"))
    placed = completed_orders(orders).select("order_id", "customer_id", "order_date", F.col("order_date").alias("_at"),
                                             F.lit(True).alias("_order"))
    # Orders without a customer are spread by their id.
    alone = F.when(F.col("customer_id").isNull(), F.xxhash64("order_id"))
    events = placed.unionByName(seen, allowMissingColumns=True).withColumns({"_month": month_label("_at"), "_alone": alone})
    # Ordered by time alone, the frame takes in visits that start at the moment of the order.
    so_far = Window.partitionBy("customer_id", "_month", "_alone").orderBy("_at")
    within = events.withColumn("_here", F.max("_visit").over(so_far)).filter("_order")

    months = events.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "_month").agg(F.max("_visit").alias("_last"))
    earlier = Window.partitionBy("customer_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("customer_id", "_month", F.max("_last").over(earlier).alias("_before"))
    credited = within.join(carried, ["customer_id", "_month"], "left").withColumn("_visit", F.coalesce("_here", "_before"))

    values = lines.groupBy("order_id").agg(F.sum(line_value()).alias("order_value"))
    return credited.join(values, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "_visit.session_id", "_visit.started_at", "_visit.channel",
        F.coalesce("order_value", F.lit(0)).alias("order_value"))


def channel_revenue(credited: DataFrame) -> DataFrame:
    """Orders and revenue per credited channel; orders without a visit are a row of their own (visited false)."""
    return credited.groupBy("channel", F.col("session_id").isNotNull().alias("visited")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast("double").alias("revenue"))


# DuckDB form over the stored table, used to test the job. Copies of a session are identical rows.
WEB_VISIT_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_id, customer_id, started_at, duration_s, page_views, channel FROM web_visits)
SELECT strftime(started_at, '%Y-%m') AS month, channel, COUNT(*) AS sessions,
       COUNT(customer_id) AS known_customer_sessions, CAST(SUM(page_views) AS BIGINT) AS page_views,
       round_even(SUM(page_views) * 100.0 / COUNT(*), 0) / 100 AS avg_page_views,
       round_even(SUM(duration_s) * 100.0 / NULLIF(COUNT(duration_s), 0), 0) / 100 AS avg_duration_s
FROM s GROUP BY 1, 2
"""

ORDER_ATTRIBUTION_SQL = """
WITH c AS (
  SELECT o.order_id, o.customer_id, o.order_date, v.session_id, v.started_at, v.channel
  FROM shop_orders o LEFT JOIN web_visits v ON v.customer_id = o.customer_id AND v.started_at <= o.order_date
  WHERE o.status = 'completed'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY v.started_at DESC NULLS LAST, v.session_id DESC) = 1
),
l AS (SELECT order_id, SUM(quantity * unit_price * (1 - discount)) AS v FROM order_lines GROUP BY 1)
SELECT c.*, CAST(COALESCE(l.v, 0) AS DOUBLE) AS order_value FROM c LEFT JOIN l ON l.order_id = c.order_id
"""
