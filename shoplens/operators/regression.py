"""Spend regression and price elasticity.

Both fits reduce the data to a handful of moments with Spark aggregates
(sums, means, centred co-moments), grouped when there is a grouping. Ordinary
least squares is then solved on the one row of moments per group, by column
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import whole_days
from shoplens.operators.ranking import attach_globals
from shoplens.operators.revenue import completed_orders

OVERALL = "__overall__"
MIN_CATEGORY_LINES = 30
# A regressor with a smaller share of its variance unexplained by the others makes the fit singular.
SINGULAR_SHARE = 1e-12


def spend_features(customers: DataFrame, orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per buyer with a known age: age, purchase spend, completed orders and days since the last one.

    Spend sums purchase line values; frequency and recency use every completed
    order, with or without lines. Recency counts whole days back from the
    latest last order of any customer, with no extra day.
    """
    spend = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id").agg(F.sum("line_value").alias("_v"))
        .groupBy("customer_id").agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("monetary"))
    )
    done = completed_orders(orders).filter(F.col("customer_id").isNotNull())
    activity = done.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("frequency"), F.max("order_date").alias("_last"))
    latest = activity.agg(F.max("_last").alias("_latest"))
    feats = attach_globals(activity, latest).select(
        "customer_id", "frequency", whole_days("_last", "_latest").alias("recency_days"))
    known = customers.filter(F.col("age").isNotNull()).select("customer_id", "age")
    return known.join(spend, "customer_id").join(feats, "customer_id").select(
        "customer_id", "age", F.col("monetary").cast("double").alias("monetary"), "frequency", "recency_days")


def _moments(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: n, means, and centred co-moments (sums of products of deviations)."""
    n = F.count(F.lit(1))
    aggs = [n.alias("n"), F.avg(y).alias("m_y"), (F.var_pop(y) * n).alias("s_y_y")]
    for i, x in enumerate(xs):
        aggs.append(F.avg(x).alias(f"m_{i}"))
        aggs.append((F.covar_pop(x, y) * n).alias(f"s_{i}_y"))
    for i, j in combinations_with_replacement(range(len(xs)), 2):
        aggs.append((F.covar_pop(xs[i], xs[j]) * n).alias(f"s_{i}_{j}"))
    cols = [y, *xs]
    complete = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    return complete.groupBy(*by).agg(*aggs)


def _sweep(moments: DataFrame, pivot: int, names: Sequence[str]) -> DataFrame:
    """Sweep the symmetric matrix of the columns s_<i>_<j> on one regressor; all turn NULL where it adds nothing new."""
    def entry(i: int, j: int) -> F.Column:
        return F.col(f"s_{names[min(i, j)]}_{names[max(i, j)]}")

    own = entry(pivot, pivot)
    divisor = F.when((F.col("n") > len(names)) & (own > F.col(f"_var_{pivot}") * SINGULAR_SHARE), own)
    swept = {}
    for i, j in combinations_with_replacement(range(len(names)), 2):
        if i == j == pivot:
            new = F.lit(-1.0) / divisor
        elif pivot in (i, j):
            new = entry(i, j) / divisor
        else:
            new = entry(i, j) - entry(i, pivot) * entry(pivot, j) / divisor
        swept[f"s_{names[i]}_{names[j]}"] = new
    return moments.withColumns(swept)


def ols(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Least squares of y on xs with an intercept, per `by` group.

    One row per group and term ('intercept' first, then xs): beta, standard
    error sqrt(diag(RSS/(n-k) inv(X'X))), t, R squared, adjusted R squared and n,
    where k counts the intercept. All but n are NULL when n <= k or the
    regressors depend on each other.
    """
    k = len(xs)
    names = [*map(str, range(k)), "y"]
    fit = _moments(df, y, xs, by)
    fit = fit.withColumns({"_tss": F.col("s_y_y"), **{f"_var_{i}": F.col(f"s_{i}_{i}") for i in range(k)}})
    for pivot in range(k):
        fit = _sweep(fit, pivot, names)

    # The swept matrix holds minus the inverse, the slopes and the residual sum of squares.
    n = F.when(F.col("n") > k + 1, F.col("n"))
    rss = F.greatest(F.col("s_y_y"), F.lit(0.0))
    variance = rss / (n - k - 1)
    intercept, spread = F.when(n.isNotNull(), F.col("m_y")), F.lit(1.0) / n
    for i in range(k):
        intercept -= F.col(f"m_{i}") * F.col(f"s_{i}_y")
        for j in range(k):
            spread -= F.col(f"m_{i}") * F.col(f"m_{j}") * F.col(f"s_{min(i, j)}_{max(i, j)}")
    r2 = F.when(F.col("_tss") > 0, 1 - rss / F.col("_tss"))
    terms = [("intercept", intercept, spread), *[(x, F.col(f"s_{i}_y"), -F.col(f"s_{i}_{i}")) for i, x in enumerate(xs)]]
    rows = F.array(*[F.struct(F.lit(name).alias("term"), beta.alias("beta"), F.sqrt(variance * share).alias("std_error"))
                     for name, beta, share in terms])
    fit = fit.select(*by, F.explode(rows).alias("_t"), F.when(n.isNotNull(), r2).alias("r2"), "n")
    return fit.select(
        *by, "_t.term", "_t.beta", "_t.std_error",
        F.when(F.col("_t.std_error") > 0, F.col("_t.beta") / F.col("_t.std_error")).alias("t_stat"),
        "r2", (1 - (1 - F.col("r2")) * (F.col("n") - 1) / F.when(F.col("n") > k + 1, F.col("n") - k - 1)).alias("adj_r2"),
        F.col("n").cast("bigint").alias("n"))


def elasticity_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed purchase lines with a positive price and discounted price: category, ln price, ln quantity."""
    heads = completed_orders(orders).select("order_id")
    price = F.col("unit_price") * (F.lit(1) - F.col("discount"))
    kept = (
        lines.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0) & (price > 0))
        .select("order_id", "product_id", "quantity", price.alias("p"))
        .join(heads, "order_id")
        .join(products.select("product_id", "category"), "product_id")
    )
    return kept.select("category", F.ln(F.col("p").cast("double")).alias("x"),
                       F.ln(F.col("quantity").cast("double")).alias("y"))


def _slope_stats(df: DataFrame) -> list:
    return [
        F.regr_count("y", "x").alias("n"),
        F.regr_slope("y", "x").alias("_b"),
        F.regr_r2("y", "x").alias("_r2"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
    ]


def price_elasticity(points: DataFrame, min_rows: int = MIN_CATEGORY_LINES) -> DataFrame:
    """Slope of ln quantity on ln price per category with at least min_rows lines, and over all lines."""
    per = points.groupBy("category").agg(*_slope_stats(points)).filter(F.col("n") >= min_rows)
    overall = points.agg(*_slope_stats(points)).select(F.lit(OVERALL).alias("category"), "*")
    both = per.unionByName(overall)
    ok = (F.col("_sxx") > 0) & (F.col("n") > 2)
    resid = (F.col("_syy") - F.col("_b") * F.col("_sxy")) / (F.col("n") - 2) / F.col("_sxx")
    t = F.when(resid > 0, F.col("_b") / F.sqrt(resid))
    return both.select(
        "category",
        F.when(ok, F.col("_b")).alias("elasticity"),
        F.when(ok, t).alias("t_stat"),
        F.when(ok, F.col("_r2")).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )


# DuckDB forms over the stored tables, used to test the jobs.
PRICE_ELASTICITY_SQL = """
WITH p AS (
  SELECT pr.category, ln((l.unit_price * (1 - l.discount))::DOUBLE) AS x, ln(l.quantity::DOUBLE) AS y
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products pr ON pr.product_id = l.product_id
  WHERE o.status = 'completed' AND l.quantity > 0 AND l.unit_price > 0 AND l.unit_price * (1 - l.discount) > 0
),
g AS (
  SELECT category, regr_count(y, x) AS n, regr_slope(y, x) AS b, regr_r2(y, x) AS r2,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM p GROUP BY 1 HAVING regr_count(y, x) >= 30
  UNION ALL
  SELECT '__overall__', regr_count(y, x), regr_slope(y, x), regr_r2(y, x), regr_sxx(y, x), regr_syy(y, x),
         regr_sxy(y, x) FROM p
)
SELECT category, b AS elasticity, b / sqrt((syy - b * sxy) / (n - 2) / sxx) AS t_stat, r2, n::BIGINT AS n FROM g
"""

SPEND_FEATURES_SQL = """
WITH pl AS (
  SELECT o.customer_id, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS v
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'completed' AND l.quantity > 0 AND o.customer_id IS NOT NULL GROUP BY 1
),
co AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS frequency, MAX(order_date) AS last
  FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, c.age, CAST(COALESCE(pl.v, 0) AS DOUBLE) AS monetary, co.frequency,
       CAST(floor(datediff('microsecond', co.last, (SELECT MAX(last) FROM co)) / 86400000000.0) AS BIGINT)
         AS recency_days
FROM shop_customers c JOIN pl ON pl.customer_id = c.customer_id JOIN co ON co.customer_id = c.customer_id
WHERE c.age IS NOT NULL
"""

# Three regressors: the centred 3 x 3 system S = [[a, b, c], [b, d, e], [c, e, f]] is inverted by its
# adjugate; statistics are NULL when n <= 4 or S is singular, and t is NULL for a zero standard error.
SPEND_REGRESSION_SQL = f"""
WITH x AS (SELECT * FROM ({SPEND_FEATURES_SQL})
           WHERE monetary IS NOT NULL AND age IS NOT NULL AND frequency IS NOT NULL AND recency_days IS NOT NULL),
m AS (
  SELECT COUNT(*) AS n, AVG(monetary) AS my, AVG(age) AS m1, AVG(frequency) AS m2, AVG(recency_days) AS m3,
         var_pop(monetary) * COUNT(*) AS tss,
         covar_pop(age, monetary) * COUNT(*) AS s1y, covar_pop(frequency, monetary) * COUNT(*) AS s2y,
         covar_pop(recency_days, monetary) * COUNT(*) AS s3y,
         var_pop(age) * COUNT(*) AS a, covar_pop(age, frequency) * COUNT(*) AS b,
         covar_pop(age, recency_days) * COUNT(*) AS c, var_pop(frequency) * COUNT(*) AS d,
         covar_pop(frequency, recency_days) * COUNT(*) AS e, var_pop(recency_days) * COUNT(*) AS f
  FROM x
),
dt AS (SELECT *, CASE WHEN n > 4 THEN NULLIF(a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d), 0)
                 END AS det FROM m),
inv AS (SELECT *, (d * f - e * e) / det AS i11, (a * f - c * c) / det AS i22, (a * d - b * b) / det AS i33,
               (c * e - b * f) / det AS i12, (b * e - c * d) / det AS i13, (b * c - a * e) / det AS i23 FROM dt),
bt AS (SELECT *, i11 * s1y + i12 * s2y + i13 * s3y AS b1, i12 * s1y + i22 * s2y + i23 * s3y AS b2,
              i13 * s1y + i23 * s2y + i33 * s3y AS b3 FROM inv),
fit AS (SELECT *, my - (b1 * m1 + b2 * m2 + b3 * m3) AS b0,
               GREATEST(tss - (b1 * s1y + b2 * s2y + b3 * s3y), 0.0) / (n - 4) AS s2,
               CASE WHEN tss > 0 THEN 1 - GREATEST(tss - (b1 * s1y + b2 * s2y + b3 * s3y), 0.0) / tss END AS r2
        FROM bt),
terms AS (
  SELECT 0 AS pos, 'intercept' AS term, b0 AS beta,
         sqrt(s2 * (1.0 / n + m1 * m1 * i11 + m2 * m2 * i22 + m3 * m3 * i33
                    + 2 * (m1 * m2 * i12 + m1 * m3 * i13 + m2 * m3 * i23))) AS se, r2, n FROM fit
  UNION ALL SELECT 1, 'age', b1, sqrt(s2 * i11), r2, n FROM fit
  UNION ALL SELECT 2, 'frequency', b2, sqrt(s2 * i22), r2, n FROM fit
  UNION ALL SELECT 3, 'recency_days', b3, sqrt(s2 * i33), r2, n FROM fit
)
SELECT term, beta, se AS std_error, CASE WHEN se > 0 THEN beta / se END AS t_stat, r2,
       1 - (1 - r2) * (n - 1) / (n - 4) AS adj_r2, n
FROM terms
"""
