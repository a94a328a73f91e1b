"""How many different customers each web channel reached in any period.

Distinct customers can't be added up over days. A sketch for each day and
channel can be merged instead: a few kilobytes that stand for all its visitors,
with a standard error of 0.8 percent. Any period is answered from these
sketches, without the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label

SKETCH_SIZE = 14  # base-2 logarithm of a sketch's number of buckets
OVERALL = "__overall__"


def _with_overall(df: DataFrame) -> DataFrame:
    """Every row twice: for its own channel, and for all channels together."""
    return df.unionByName(df.withColumn("channel", F.lit(OVERALL)))


def daily_visitors(visits: DataFrame) -> DataFrame:
    """One sketch of known visitors per day and channel; merge those of any days with `hll_union_agg`."""
    return visits.filter(F.col("customer_id").isNotNull()).groupBy(F.to_date("started_at").alias("day"), "channel").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("visitors"))


def visitor_reach(daily: DataFrame) -> DataFrame:
    """Estimated different visitors for every channel and span of calendar months between the first and the last."""
    months = _with_overall(daily).groupBy("channel", F.trunc("day", "month").alias("month")).agg(
        F.hll_union_agg("visitors").alias("visitors"))
    last = daily.agg(F.trunc(F.max("day"), "month")).scalar()
    first = daily.agg(F.trunc(F.min("day"), "month")).scalar()
    # All spans: every first month, and for it every month from there on, with a sketch or without.
    spans = daily.select("channel").distinct().unionByName(daily.limit(1).select(F.lit(OVERALL).alias("channel")))
    spans = spans.withColumn("first", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    spans = spans.withColumn("month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))))
    held = months.select(F.col("channel").alias("_channel"), F.col("month").alias("_month"), "visitors")
    # One sketch for each month and channel: a bounded number of rows.
    joined = spans.join(F.broadcast(held), F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("month") == F.col("_month")), "left")
    upto = Window.partitionBy("channel", "first").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    seen = joined.withColumn("visitors", F.hll_sketch_estimate(F.hll_union_agg("visitors").over(upto)).cast("double"))
    return seen.filter("visitors > 0").select(
        "channel", month_label("first").alias("first_month"), month_label("month").alias("last_month"), "visitors")


def exact_reach(visits: DataFrame) -> DataFrame:
    """The exact numbers for the same rows, for measuring the error of the estimates.

    Within a period a customer is counted in the first month of it that they came in. So it is enough to know how many
    came in each month, by the month of their visit before.
    """
    came = _with_overall(visits.filter(F.col("customer_id").isNotNull()).select(
        "channel", "customer_id", F.trunc("started_at", "month").alias("month")).distinct()).distinct()
    earlier = F.lag("month").over(Window.partitionBy("channel", "customer_id").orderBy("month"))
    counts = came.withColumn("before", earlier).groupBy("channel", "month", "before").agg(F.count(F.lit(1)).alias("n"))
    ends = came.select("month").distinct().agg(F.min("month").alias("low"), F.max("month").alias("high"))
    month = F.expr("INTERVAL 1 MONTH")
    # A row counts for the periods that begin after the visit before and end with this month or later.
    low, high = ends.select("low").scalar(), ends.select("high").scalar()
    begins = counts.withColumn("first", F.explode(F.sequence(F.coalesce(F.col("before") + month, low), "month", month)))
    counted = begins.withColumn("last", F.explode(F.sequence("month", high, month)))
    return counted.groupBy("channel", month_label("first").alias("first_month"), month_label("last").alias("last_month")).agg(
        F.sum("n").alias("exact"))


def largest_error(estimates: DataFrame, exact: DataFrame) -> DataFrame:
    """One row: the number of estimates and their largest relative error."""
    e = exact.withColumnsRenamed({"channel": "_channel", "first_month": "_first", "last_month": "_last"})
    same = (F.col("channel").eqNullSafe(F.col("_channel"))) & (F.col("first_month") == F.col("_first")) & (F.col("last_month") == F.col("_last"))
    both = estimates.join(e, same, "full")
    error = F.abs(F.coalesce("visitors", F.lit(0)) - F.col("exact")) / F.col("exact")
    return both.agg(F.count("exact").alias("periods"), F.max(error).alias("largest_error"))
