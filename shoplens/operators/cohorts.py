"""Signup cohorts and their monthly retention.

Orders are first reduced to distinct (customer, order month) pairs, a partial
aggregate that collapses a customer with thousands of orders map-side; only
then are they joined to the customers' signup month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import ratio_round
from shoplens.operators.ranking import attach_globals
from shoplens.operators.revenue import completed_orders

MAX_OFFSET = 11
RATE_PLACES = 4


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Customers per signup month ('yyyy-MM'), buyers or not."""
    return customers.groupBy(month_label("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )


def cohort_retention(customers: DataFrame, orders: DataFrame, max_offset: int = MAX_OFFSET,
                     zero_fill: bool = False) -> DataFrame:
    """Share of each signup cohort active (a completed order) at month offsets 0..max_offset.

    retention_rate is active / cohort size rounded to 4 places, ties to even,
    from the exact ratio. Cells without activity have no row, unless
    `zero_fill`: then every observable cell (its month no later than the month
    of the last completed order) is listed, with 0 where nobody was active, so
    that a mean over cohorts is not biased towards the active ones.
    """
    active_months = (
        completed_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", _month_index("order_date").alias("_om"))
        .distinct()
    )
    signups = customers.select("customer_id", _month_index("signup_date").alias("_sm"),
                               month_label("signup_date").alias("cohort_month"))
    cells = (
        active_months.join(signups, "customer_id")
        .withColumn("month_offset", (F.col("_om") - F.col("_sm")).cast("int"))
        .filter(F.col("month_offset").between(0, max_offset))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = ["cohort_month", "month_offset", "active_customers", "cohort_size",
           ratio_round("active_customers", "cohort_size", RATE_PLACES).alias("retention_rate")]
    if not zero_fill:
        return cells.join(cohort_sizes(customers), "cohort_month").select(*out)
    # One row per cohort (a month), exploded to its observable offsets: months x offsets rows, no cross join.
    sized = customers.groupBy(month_label("signup_date").alias("cohort_month"),
                              _month_index("signup_date").alias("_sm")).agg(F.count(F.lit(1)).alias("cohort_size"))
    last = completed_orders(orders).agg(F.max(_month_index("order_date")).alias("_last"))
    grid = attach_globals(sized, last).filter(F.col("_last") >= F.col("_sm")).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(max_offset), F.col("_last") - F.col("_sm"))))
        .alias("month_offset"),
    )
    filled = grid.join(cells, ["cohort_month", "month_offset"], "left").withColumn(
        "active_customers", F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint"))
    return filled.select(*out)


def cohort_matrix(retention: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """One row per cohort, one column mK per month offset K; NULL where there is no activity."""
    offsets = list(range(max_offset + 1))
    wide = retention.groupBy("cohort_month").pivot("month_offset", offsets).agg(F.first("retention_rate"))
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def retention_curve(retention: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded rates per offset over cohorts with a row there (exact, 4 places)."""
    units = F.rint(F.col("retention_rate") * 10**RATE_PLACES).cast("bigint")
    g = retention.groupBy("month_offset").agg(F.sum(units).alias("_u"), F.count(F.lit(1)).alias("cohorts"))
    return g.select(
        "month_offset",
        ratio_round("_u", F.col("cohorts") * 10**RATE_PLACES, RATE_PLACES).alias("mean_retention"),
        "cohorts",
    )


# DuckDB forms over the stored tables, used to test the jobs.
COHORT_SIZES_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM shop_customers GROUP BY 1
"""

_RETENTION_CELLS = """
  SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
         CAST(12 * (year(o.order_date) - year(c.signup_date)) + month(o.order_date) - month(c.signup_date)
              AS INTEGER) AS month_offset,
         COUNT(DISTINCT c.customer_id) AS active_customers
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.status = 'completed'
  GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({_RETENTION_CELLS}), s AS ({COHORT_SIZES_SQL})
SELECT a.cohort_month, a.month_offset, a.active_customers, s.cohort_size,
       round_even(a.active_customers * 10000.0 / s.cohort_size, 0) / 10000 AS retention_rate
FROM a JOIN s USING (cohort_month)
WHERE a.month_offset BETWEEN 0 AND 11
"""

RETENTION_CURVE_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT month_offset,
       round_even(SUM(CAST(round(retention_rate * 10000) AS BIGINT)) * 1.0 / COUNT(*), 0) / 10000 AS mean_retention,
       COUNT(*) AS cohorts
FROM r GROUP BY 1
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month,
""" + ",\n".join(
    f"       MAX(CASE WHEN month_offset = {k} THEN retention_rate END) AS m{k}" for k in range(12)
) + """
FROM r GROUP BY 1
"""
