"""Customer value: RFM metrics, quintile scores, segments, lifetime value and the customer export.

Global values (the reference date, the data span, the margin rate, the
customer count) are one-row aggregates inlined as scalar subqueries. Ranks
for the quintile scores come from the distributed global rank, never from a
single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_timestamp, whole_days
from shoplens.functions.numbers import exact_mean, ratio_round, round_even, round_exact
from shoplens.functions.text import sql_strip, sql_title_case, strip_ws, title_case
from shoplens.operators.ranking import (
    attach_globals,
    equal_width_histogram,
    equal_width_histogram_sql,
    exact_percentiles,
    global_rank,
    global_ranks,
    materialize,
)
from shoplens.operators.revenue import LINE_VALUE_SCALE

DAYS_PER_YEAR = 365.25
MIN_SPAN_YEARS = 0.5
MIN_TENURE_YEARS = 0.25

# Segment names, each with the first rule on the R, F and M scores that assigns it.
SEGMENT_RULES = (
    ("Champions", "R_score >= 4 AND F_score >= 4 AND M_score >= 4"),
    ("Loyal Customers", "R_score >= 3 AND F_score >= 3"),
    ("New/Promising", "R_score >= 4 AND F_score <= 2"),
    ("At Risk (High Value)", "R_score <= 2 AND F_score >= 4"),
    ("Hibernating/Lost", "R_score <= 2 AND F_score <= 2 AND M_score <= 2"),
)
OTHER_SEGMENT = "Needs Attention"
WIN_BACK_SEGMENTS = ("At Risk (High Value)", "Hibernating/Lost")


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Per customer: first and last purchase time, distinct orders and exact spend.

    Orders without a customer form one row with a NULL customer_id, so the
    earliest and latest purchase of all can be read here. Everything about
    customer value starts from this table. It is checkpointed, so purchase lines
    are read once. Lines are summed per order first, map-side.
    """
    per_order = purchases.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.coalesce(F.sum("line_value"), F.lit(0)).alias("_value"),
    )
    return materialize(per_order.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_value").alias("monetary"),
    ))


def reference_date(history: DataFrame) -> DataFrame:
    """One row: the latest purchase time plus one day."""
    return history.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("ref_date"))


def rfm_metrics(history: DataFrame) -> DataFrame:
    """Recency (whole days to the reference date), distinct orders and exact spend per buying customer."""
    known = history.filter(F.col("customer_id").isNotNull())
    return attach_globals(known, reference_date(history)).select(
        "customer_id",
        whole_days("last_purchase", "ref_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def with_metrics(customers: DataFrame, metrics: DataFrame, history: DataFrame) -> DataFrame:
    """Every customer with RFM metrics; non-buyers get 0, 0 and days from signup to the reference date."""
    ref = reference_date(history)
    joined = attach_globals(customers.join(metrics, "customer_id", "left"), ref)
    return joined.withColumns({
        "recency_days": F.coalesce(F.col("recency_days"), whole_days("signup_date", "ref_date")),
        "frequency": F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint"),
        "monetary": F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(38,4)")),
    }).drop("ref_date")


def _quintile(rank_col: str, n_col: str, q: int = 5) -> F.Column:
    """max(1, ceil(q*(r-1)/(n-1))) in integer arithmetic; 1 when n = 1."""
    r, n = F.col(rank_col), F.col(n_col)
    num = F.lit(q) * (r - 1)
    ceil_div = F.floor((num + n - 2) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def rfm_scores(scored_base: DataFrame, q: int = 5) -> DataFrame:
    """Quintile scores of recency (reversed), frequency and monetary over all rows.

    Each measure ranks every row ascending, ties by lower customer_id; the rank
    is cut into q bins of equal rank width, the way pandas' qcut cuts ranks.
    """
    n = scored_base.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_ranks(scored_base, {
        f"_{measure}r": [F.col(col), F.col("customer_id")]
        for measure, col in (("R", "recency_days"), ("F", "frequency"), ("M", "monetary"))
    })
    ranked = attach_globals(ranked, n)
    out = ranked.withColumns({
        "R_score": (F.lit(q + 1) - _quintile("_Rr", "_n", q)).cast("int"),
        "F_score": _quintile("_Fr", "_n", q),
        "M_score": _quintile("_Mr", "_n", q),
    })
    out = out.withColumn(
        "RFM_score",
        F.concat(F.col("R_score").cast("string"), F.col("F_score").cast("string"), F.col("M_score").cast("string")),
    )
    return out.drop("_Rr", "_Fr", "_Mr", "_n")


def segment_expr() -> F.Column:
    chain = None
    for name, rule in SEGMENT_RULES:
        cond = F.expr(rule)
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Name each customer's segment by the first rule their scores satisfy."""
    return scores.withColumn("segment", segment_expr())


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend (2 places, ties to even) per segment."""
    g = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("recency_days").alias("_r"),
        F.sum("frequency").alias("_f"),
        F.sum("monetary").alias("_m"),
    )
    return g.select(
        "segment",
        "n_customers",
        ratio_round("_r", "n_customers", 2).alias("avg_recency"),
        ratio_round("_f", "n_customers", 2).alias("avg_frequency"),
        exact_mean("_m", "n_customers", LINE_VALUE_SCALE, 2).alias("avg_monetary"),
    )


def margin_rate(products: DataFrame) -> DataFrame:
    """One row: mean of (price - cost) / price over products with a cost and a non-zero price."""
    used = products.filter(F.col("cost").isNotNull() & (F.col("unit_price") != 0))
    rate = F.try_divide(F.col("unit_price") - F.col("cost"), F.col("unit_price"))
    return used.agg(
        F.avg(rate).cast("double").alias("margin_rate"),
        F.count(F.lit(1)).alias("products_used"),
    )


def data_span(history: DataFrame) -> DataFrame:
    """One row: first and last purchase time and the span in years (at least half a year)."""
    b = history.agg(F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"))
    years = whole_days("first_purchase", "last_purchase") / F.lit(DAYS_PER_YEAR)
    return b.withColumn("span_years", F.greatest(years, F.lit(MIN_SPAN_YEARS)))


def cltv(segments: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """Predicted lifetime value of every buyer: order value x yearly frequency x tenure x margin."""
    span = data_span(history).select("last_purchase", "span_years")
    margin = margin_rate(products).select("margin_rate")
    buyers = attach_globals(attach_globals(segments.filter(F.col("frequency") > 0), span), margin)
    aov = F.col("monetary").cast("double") / F.col("frequency")
    freq = F.col("frequency") / F.col("span_years")
    tenure = F.greatest(
        whole_days(as_timestamp("signup_date"), "last_purchase") / F.lit(DAYS_PER_YEAR), F.lit(MIN_TENURE_YEARS)
    )
    out = buyers.select(
        "customer_id", "name", "segment",
        aov.alias("avg_order_value"),
        freq.alias("purchase_freq_per_year"),
        tenure.alias("tenure_years"),
        "margin_rate",
    )
    value = F.col("avg_order_value") * F.col("purchase_freq_per_year") * F.col("tenure_years") * F.col("margin_rate")
    return out.withColumn("predicted_cltv", round_even(value, 2)).drop("margin_rate")


def cltv_ranking(values: DataFrame) -> DataFrame:
    """Every buyer with its 1-based position by predicted value, highest first, ties by lower id."""
    ranked = global_rank(values, [-F.col("predicted_cltv"), F.col("customer_id")])
    return ranked.select("rank", *[c for c in values.columns])


def cltv_summary(values: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """Buyers, mean, median and P90 of predicted value, overall and per segment.

    The values feed the counts, the percentile jobs and the output, so they are
    checkpointed once; otherwise each of those jobs would derive them again.
    """
    values = materialize(values.select("segment", "predicted_cltv"))
    cents = F.rint(F.col("predicted_cltv") * 100).cast("bigint")
    overall_label = F.lit("__overall__")
    tagged = values.select("segment", "predicted_cltv")
    both = tagged.unionByName(tagged.select(overall_label.alias("segment"), "predicted_cltv"))
    stats = both.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(cents).alias("_cents"),
    )
    pct = exact_percentiles(both, "predicted_cltv", [0.5, 0.9], by=["segment"], names=["_median", "_p90"])
    margin = margin_rate(products).select(round_even("margin_rate", 4).alias("margin_rate"))
    span = data_span(history).select(round_even("span_years", 2).alias("span_years"))
    out = stats.join(pct, "segment")
    out = attach_globals(attach_globals(out, margin), span)
    return out.select(
        "segment",
        "buyers",
        ratio_round("_cents", F.col("buyers") * 100, 2).alias("mean_cltv"),
        round_even("_median", 2).alias("median_cltv"),
        round_even("_p90", 2).alias("p90_cltv"),
        "margin_rate",
        "span_years",
    )


def reactivation_candidates(segments: DataFrame, values: DataFrame) -> DataFrame:
    """At-risk and hibernating customers who can be mailed, one per normalised email address.

    Of customers sharing an address, the one with the highest predicted value
    stays (never bought: lowest), ties to the lower customer_id.
    """
    reachable = segments.filter(F.col("segment").isin(*WIN_BACK_SEGMENTS)).withColumn("email", F.lower(strip_ws("email")))
    valued = reachable.filter(F.col("email") != "").join(values.select("customer_id", "predicted_cltv"), "customer_id", "left")
    best = valued.groupBy("email").agg(F.max(F.struct(
        "predicted_cltv", (-F.col("customer_id")).alias("_order"), "customer_id", "name", "segment", "recency_days")).alias("_c"))
    return best.select("_c.customer_id", "_c.name", "email", "_c.segment",
                       F.col("_c.recency_days").cast("bigint").alias("recency_days"), "_c.predicted_cltv")


def cltv_histogram(values: DataFrame, bins: int = 40) -> DataFrame:
    return equal_width_histogram(values, "predicted_cltv", bins)


def clean_customers(customers_with_metrics: DataFrame) -> DataFrame:
    """Every customer with cleaned contact fields, RFM metrics, order value and a buyer flag."""
    c = customers_with_metrics
    units = (F.col("monetary") * F.lit(10**LINE_VALUE_SCALE)).cast("decimal(38,0)")
    aov = F.when(F.col("frequency") > 0,
                 ratio_round(units, F.col("frequency") * F.lit(10**LINE_VALUE_SCALE), 2)).otherwise(F.lit(0.0))
    return c.select(
        "customer_id",
        strip_ws("name").alias("name"),
        F.lower(strip_ws("email")).alias("email"),
        "age",
        "gender",
        title_case("city").alias("city"),
        "country",
        "signup_date",
        F.col("recency_days").cast("bigint").alias("recency_days"),
        "frequency",
        round_exact("monetary", 2).alias("monetary"),
        aov.alias("avg_order_value"),
        F.when(F.col("frequency") > 0, 1).otherwise(0).cast("int").alias("has_purchased"),
    )


# DuckDB forms over the stored tables, used to test the jobs.
_PURCHASES = """
  SELECT o.customer_id, o.order_id, o.order_date, l.quantity * l.unit_price * (1 - l.discount) AS v
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.status = 'completed' AND l.quantity > 0
"""

RFM_METRICS_SQL = f"""
WITH p AS ({_PURCHASES}),
ref AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS d FROM p)
SELECT customer_id,
       CAST(floor(datediff('microsecond', MAX(order_date), (SELECT d FROM ref)) / 86400000000.0) AS BIGINT)
         AS recency_days,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS monetary
FROM p WHERE customer_id IS NOT NULL GROUP BY 1
"""

RFM_SCORES_SQL = f"""
WITH p AS ({_PURCHASES}),
ref AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS d FROM p),
m AS (SELECT customer_id, MAX(order_date) AS last, COUNT(DISTINCT order_id) AS f, COALESCE(SUM(v), 0) AS mon
      FROM p WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (
  SELECT c.customer_id,
         CAST(floor(datediff('microsecond', COALESCE(m.last, CAST(c.signup_date AS TIMESTAMP)),
              (SELECT d FROM ref)) / 86400000000.0) AS BIGINT) AS recency_days,
         COALESCE(m.f, 0) AS frequency, COALESCE(m.mon, 0) AS monetary
  FROM shop_customers c LEFT JOIN m ON c.customer_id = m.customer_id
),
r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY recency_days, customer_id) AS rr,
            ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS fr,
            ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS mr,
            COUNT(*) OVER () AS n
  FROM b
),
s AS (
  SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (rr - 1) / (n - 1)) AS INTEGER)) END
              AS INTEGER) AS R_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (fr - 1) / (n - 1)) AS INTEGER)) END
              AS INTEGER) AS F_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (mr - 1) / (n - 1)) AS INTEGER)) END
              AS INTEGER) AS M_score
  FROM r
)
SELECT *, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score FROM s
"""

MARGIN_RATE_SQL = """
SELECT CAST(AVG((unit_price - cost)::DOUBLE / unit_price::DOUBLE) AS DOUBLE) AS margin_rate,
       COUNT(*) AS products_used
FROM shop_products WHERE cost IS NOT NULL AND unit_price <> 0
"""

RFM_SEGMENTS_SQL = f"""
SELECT s.customer_id, c.name, c.email, c.signup_date, c.city, c.country, s.recency_days, s.frequency,
       s.monetary, s.R_score, s.F_score, s.M_score, s.RFM_score,
       CASE WHEN s.R_score >= 4 AND s.F_score >= 4 AND s.M_score >= 4 THEN 'Champions'
            WHEN s.R_score >= 3 AND s.F_score >= 3 THEN 'Loyal Customers'
            WHEN s.R_score >= 4 AND s.F_score <= 2 THEN 'New/Promising'
            WHEN s.R_score <= 2 AND s.F_score >= 4 THEN 'At Risk (High Value)'
            WHEN s.R_score <= 2 AND s.F_score <= 2 AND s.M_score <= 2 THEN 'Hibernating/Lost'
            ELSE 'Needs Attention' END AS segment
FROM ({RFM_SCORES_SQL}) s JOIN shop_customers c ON s.customer_id = c.customer_id
"""

# Means as exact ratios rounded half to even; spend goes back to its exact 4-place decimal first.
SEGMENT_SUMMARY_SQL = f"""
SELECT segment, COUNT(*) AS n_customers,
       round_even(SUM(recency_days) * 100.0 / COUNT(*), 0) / 100 AS avg_recency,
       round_even(SUM(frequency) * 100.0 / COUNT(*), 0) / 100 AS avg_frequency,
       round_even(SUM(CAST(monetary AS DECIMAL(38, 4))) * 100 / COUNT(*), 0) / 100 AS avg_monetary
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment
"""

CLTV_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
p AS ({_PURCHASES}),
span AS (
  SELECT MAX(order_date) AS last_purchase,
         GREATEST(floor(datediff('microsecond', MIN(order_date), MAX(order_date)) / 86400000000.0) / 365.25,
                  0.5) AS span_years
  FROM p
),
mr AS (SELECT AVG((unit_price - cost)::DOUBLE / unit_price::DOUBLE) AS margin_rate
       FROM shop_products WHERE cost IS NOT NULL AND unit_price <> 0),
b AS (
  SELECT s.customer_id, s.name, s.segment,
         s.monetary / s.frequency AS avg_order_value,
         s.frequency / span.span_years AS purchase_freq_per_year,
         GREATEST(floor(datediff('microsecond', CAST(s.signup_date AS TIMESTAMP), span.last_purchase)
                        / 86400000000.0) / 365.25, 0.25) AS tenure_years,
         mr.margin_rate
  FROM seg s, span, mr WHERE s.frequency > 0
)
SELECT customer_id, name, segment, avg_order_value, purchase_freq_per_year, tenure_years,
       round_even(avg_order_value * purchase_freq_per_year * tenure_years * margin_rate * 100, 0) / 100
         AS predicted_cltv
FROM b
"""

CLTV_RANKING_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY predicted_cltv DESC, customer_id) AS rank, *
FROM ({CLTV_SQL})
"""

# Percentiles interpolate between the order statistics at floor and ceil of p * (n - 1), NumPy's way.
CLTV_SUMMARY_SQL = f"""
WITH v AS ({CLTV_SQL}),
grp AS (SELECT segment, predicted_cltv AS x FROM v UNION ALL SELECT '__overall__', predicted_cltv FROM v),
r AS (SELECT segment, x, ROW_NUMBER() OVER (PARTITION BY segment ORDER BY x) AS rn,
             COUNT(*) OVER (PARTITION BY segment) AS n FROM grp),
q AS (SELECT g.segment, t.p, (g.n - 1) * t.p AS h
      FROM (SELECT DISTINCT segment, n FROM r) g, (VALUES (0.5::DOUBLE), (0.9::DOUBLE)) t(p)),
ends AS (
  SELECT q.segment, q.p, q.h - floor(q.h) AS f,
         MAX(CASE WHEN r.rn = floor(q.h) + 1 THEN r.x END) AS lo,
         MAX(CASE WHEN r.rn = ceil(q.h) + 1 THEN r.x END) AS hi
  FROM q JOIN r ON q.segment = r.segment GROUP BY q.segment, q.p, q.h
),
pct AS (
  SELECT segment,
         MAX(CASE WHEN p = 0.5 THEN CASE WHEN f < 0.5 THEN lo + (hi - lo) * f ELSE hi - (hi - lo) * (1 - f) END END)
           AS median,
         MAX(CASE WHEN p = 0.9 THEN CASE WHEN f < 0.5 THEN lo + (hi - lo) * f ELSE hi - (hi - lo) * (1 - f) END END)
           AS p90
  FROM ends GROUP BY segment
),
s AS (SELECT segment, COUNT(*) AS buyers, SUM(CAST(round(x * 100) AS BIGINT)) AS cents FROM grp GROUP BY segment),
mr AS (SELECT AVG((unit_price - cost)::DOUBLE / unit_price::DOUBLE) AS margin_rate
       FROM shop_products WHERE cost IS NOT NULL AND unit_price <> 0),
p AS ({_PURCHASES}),
span AS (SELECT GREATEST(floor(datediff('microsecond', MIN(order_date), MAX(order_date)) / 86400000000.0) / 365.25,
                         0.5) AS span_years FROM p)
SELECT s.segment, s.buyers,
       round_even(s.cents / s.buyers, 0) / 100 AS mean_cltv,
       round_even(pct.median * 100, 0) / 100 AS median_cltv,
       round_even(pct.p90 * 100, 0) / 100 AS p90_cltv,
       round_even(mr.margin_rate * 10000, 0) / 10000 AS margin_rate,
       round_even(span.span_years * 100, 0) / 100 AS span_years
FROM s JOIN pct ON s.segment = pct.segment, mr, span
"""

CLTV_HISTOGRAM_SQL = equal_width_histogram_sql(f"SELECT predicted_cltv AS x FROM ({CLTV_SQL})", 40)

# Money is rounded half to even from its exact 4-place units, so a true tie stays a tie.
CLEAN_CUSTOMER_EXPORT_SQL = f"""
WITH p AS ({_PURCHASES}),
ref AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS d FROM p),
m AS (SELECT customer_id, MAX(order_date) AS last, COUNT(DISTINCT order_id) AS f,
             CAST(COALESCE(SUM(v), 0) * 10000 AS BIGINT) AS units
      FROM p WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id,
       {sql_strip('c.name')} AS name,
       lower({sql_strip('c.email')}) AS email,
       c.age, c.gender, {sql_title_case('c.city')} AS city, c.country, c.signup_date,
       CAST(floor(datediff('microsecond', COALESCE(m.last, CAST(c.signup_date AS TIMESTAMP)), (SELECT d FROM ref))
                  / 86400000000.0) AS BIGINT) AS recency_days,
       COALESCE(m.f, 0) AS frequency,
       COALESCE(round_even(m.units / 100.0, 0) / 100, 0.0) AS monetary,
       CASE WHEN COALESCE(m.f, 0) > 0 THEN round_even(m.units / (m.f * 100.0), 0) / 100 ELSE 0.0 END
         AS avg_order_value,
       CAST(CASE WHEN COALESCE(m.f, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_purchased
FROM shop_customers c LEFT JOIN m ON c.customer_id = m.customer_id
"""
