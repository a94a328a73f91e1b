"""Revenue forecasts and simulated revenue ranges.

Each series is a list of monthly totals: one value per calendar month, so a
series grows with time, not with the data. Series are gathered per key and
run in parallel: Holt's recursion is an `aggregate` fold over the sorted
months, the straight-line trend is a least-squares fit on the month position.

The revenue range simulates scenarios per series with draws derived from a
hash of (seed, series, scenario, month): the same seed gives the same draws
whatever the partitioning. Scenarios are generated by exploding a sequence
on each series' single row, so no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_even
from shoplens.operators.ranking import attach_globals, equal_width_histogram
from shoplens.operators.revenue import MONTHLY_REVENUE_BY_CATEGORY_SQL, TRIMMED_MONTHLY_REVENUE_SQL

ALPHA = 0.4
BETA = 0.2
HORIZON = 6
N_SIMULATIONS = 10_000
SIM_MONTHS = 12
SEED = 42
HASH_SPACE = 2**53


def _series(series: DataFrame, by: Sequence[str], value: str = "revenue") -> DataFrame:
    """One row per series: months in order with their values, and the last month."""
    gathered = series.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("month").alias("m"), F.col(value).cast("double").alias("y"))))
        .alias("_pts"))
    return gathered.select(
        *by,
        F.transform("_pts", lambda p: p["y"]).alias("_y"),
        F.element_at("_pts", -1)["m"].alias("_last_month"),
    ).withColumn("_n", F.size("_y"))


def _future(df: DataFrame, horizon: int) -> DataFrame:
    """Explode steps 1..horizon with their 'yyyy-MM' month after the series' last month."""
    out = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    start = F.to_date(F.concat(F.col("_last_month"), F.lit("-01")))
    return out.withColumn("month", F.date_format(F.add_months(start, F.col("step")), "yyyy-MM"))


def holt_state(series: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Per series: final level and trend of Holt's method, with the in-sample one-step error sums."""
    s = _series(series, by)
    y0 = F.col("_y")[0]
    b0 = F.when(F.col("_n") > 1, F.col("_y")[1] - y0).otherwise(F.lit(0.0))
    init = F.struct(y0.alias("l"), b0.alias("b"), F.lit(0.0).alias("sae"), F.lit(0.0).alias("sse"))

    def step(st, v):
        f = st["l"] + st["b"]
        level = F.lit(alpha) * v + F.lit(1 - alpha) * f
        trend = F.lit(beta) * (level - st["l"]) + F.lit(1 - beta) * st["b"]
        e = v - f
        return F.struct(level.alias("l"), trend.alias("b"), (st["sae"] + F.abs(e)).alias("sae"),
                        (st["sse"] + e * e).alias("sse"))

    rest = F.slice("_y", 2, F.greatest(F.col("_n") - 1, F.lit(0)))
    folded = s.filter(F.col("_n") > 0).withColumn("_st", F.aggregate(rest, init, step))
    return folded.select(*by, "_n", "_last_month", "_y", F.col("_st.l").alias("level"),
                         F.col("_st.b").alias("trend"), F.col("_st.sae").alias("_sae"),
                         F.col("_st.sse").alias("_sse"))


def holt_forecast(series: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA, beta: float = BETA,
                  horizon: int = HORIZON) -> DataFrame:
    """Holt linear-trend forecasts l + h*b for h = 1..horizon after the last month, unrounded."""
    st = holt_state(series, by, alpha, beta)
    return _future(st, horizon).select(
        *by, F.col("step").cast("int").alias("step"), "month",
        (F.col("level") + F.col("step") * F.col("trend")).alias("holt_forecast"))


def trend_fit(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per series: least-squares intercept a and slope b of value on position t = 0..n-1."""
    s = _series(series, by)
    pts = s.select(*by, "_n", "_last_month", F.posexplode("_y").alias("t", "y"))
    return pts.groupBy(*by, "_n", "_last_month").agg(
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("b"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("a"),
    )


def trend_forecast(series: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """Straight-line forecasts a + b*(n - 1 + h) for h = 1..horizon, unrounded."""
    fit = trend_fit(series, by)
    return _future(fit, horizon).select(
        *by, F.col("step").cast("int").alias("step"), "month",
        (F.col("a") + F.col("b") * (F.col("_n") - 1 + F.col("step"))).alias("linear_trend_forecast"))


def forecast_table(series: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """Both forecasts per future month, rounded to 2 places, ties to even."""
    h = holt_forecast(series, by, horizon=horizon)
    t = trend_forecast(series, by, horizon=horizon)
    return h.join(t, [*by, "step", "month"]).select(
        *by, "month",
        round_even("holt_forecast", 2).alias("holt_forecast"),
        round_even("linear_trend_forecast", 2).alias("linear_trend_forecast"),
    )


def forecast_accuracy(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Months, mean, slope, Holt one-step MAE and RMSE, and trend MAE, rounded to 2 places."""
    st = holt_state(series, by)
    fit = trend_fit(series, by)
    both = st.join(fit.select(*by, "a", "b"), list(by)) if by else attach_globals(st, fit.select("a", "b"))
    resid = F.aggregate(
        F.transform("_y", lambda y, t: F.abs(y - (F.col("a") + F.col("b") * t))), F.lit(0.0), lambda acc, x: acc + x)
    total = F.aggregate("_y", F.lit(0.0), lambda acc, x: acc + x)
    return both.select(
        *by,
        F.col("_n").cast("bigint").alias("n_months"),
        round_even(total / F.col("_n"), 2).alias("mean_revenue"),
        round_even("b", 2).alias("trend_slope"),
        round_even(F.col("_sae") / F.col("_n"), 2).alias("holt_mae"),
        round_even(F.sqrt(F.col("_sse") / F.col("_n")), 2).alias("holt_rmse"),
        round_even(resid / F.col("_n"), 2).alias("trend_mae"),
    )


def _uniform(seed: int, *parts: F.Column) -> F.Column:
    """A repeatable uniform draw in (0, 1) from a 64-bit hash of the seed and the parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(HASH_SPACE)).cast("double") + 0.5) / F.lit(float(HASH_SPACE))


def simulated_totals(series: DataFrame, by: Sequence[str] = (), n: int = N_SIMULATIONS,
                     months: int = SIM_MONTHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Scenario totals per series: each sums `months` normal(mean, sample sd) draws floored at 0.

    Also returns each series' mean and sample standard deviation. A series
    with one month has no standard deviation and no scenarios.
    """
    stats = series.groupBy(*by).agg(F.avg(F.col("revenue").cast("double")).alias("mu"),
                                    F.stddev_samp(F.col("revenue").cast("double")).alias("sigma"))
    key = F.concat_ws("\u0001", *[F.col(b).cast("string") for b in by]) if by else F.lit("")
    scen = stats.filter(F.col("sigma").isNotNull()).withColumn("_key", key).withColumn(
        "scenario", F.explode(F.sequence(F.lit(1), F.lit(n))))
    draws = scen.withColumn("_m", F.explode(F.sequence(F.lit(1), F.lit(months))))
    u1 = _uniform(seed, F.col("_key"), F.col("scenario"), F.col("_m"), F.lit(1))
    u2 = _uniform(seed, F.col("_key"), F.col("scenario"), F.col("_m"), F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    draws = draws.withColumn("_d", F.greatest(F.col("mu") + F.col("sigma") * z, F.lit(0.0)))
    totals = draws.groupBy(*by, "scenario").agg(F.sum("_d").alias("total"))
    return totals, stats


def revenue_risk_bands(series: DataFrame, by: Sequence[str] = (), n: int = N_SIMULATIONS,
                       months: int = SIM_MONTHS, seed: int = SEED) -> DataFrame:
    """Mean and sample sd of monthly revenue, and the mean, P10, P50 and P90 of simulated yearly totals."""
    totals, stats = simulated_totals(series, by, n, months, seed)
    # Each series holds n scenario totals, a bounded group: an exact percentile fits one task.
    sims = totals.groupBy(*by).agg(
        F.avg("total").alias("_mean"),
        F.percentile("total", [0.1, 0.5, 0.9]).alias("_p"),
    )
    joined = stats.join(sims, list(by), "left") if by else attach_globals(stats, sims)
    return joined.select(
        *by,
        round_even("mu", 2).alias("historical_monthly_mean"),
        round_even("sigma", 2).alias("historical_monthly_std"),
        F.lit(n).cast("bigint").alias("n_simulations"),
        round_even("_mean", 2).alias("sim_mean"),
        round_even(F.col("_p")[0], 2).alias("sim_p10"),
        round_even(F.col("_p")[1], 2).alias("sim_p50"),
        round_even(F.col("_p")[2], 2).alias("sim_p90"),
    )


def simulated_revenue_histogram(series: DataFrame, bins: int = 50, n: int = N_SIMULATIONS,
                                seed: int = SEED) -> DataFrame:
    """Equal-width bin counts of the simulated yearly totals."""
    totals, _ = simulated_totals(series, (), n, SIM_MONTHS, seed)
    return equal_width_histogram(totals, "total", bins)



# DuckDB forms over the stored tables, used to test the jobs. A series query has
# columns g (which series), t (position 0..n-1), month and y. Holt's recursion is
# a recursive CTE over t, carrying per series the level l, the trend b and the
# one-step fitted value f of each position.
def _forecast_ctes(series_sql: str) -> str:
    return f"""
s AS ({series_sql}),
h(g, t, l, b, f) AS (
  SELECT s0.g, s0.t, s0.y, COALESCE(s1.y - s0.y, 0.0), s0.y
  FROM s s0 LEFT JOIN s s1 ON s1.g = s0.g AND s1.t = 1 WHERE s0.t = 0
  UNION ALL
  SELECT g, t, l2, {BETA}::DOUBLE * (l2 - lp) + (1 - {BETA}::DOUBLE) * bp, fp
  FROM (SELECT s.g, s.t, h.l AS lp, h.b AS bp, h.l + h.b AS fp,
               {ALPHA}::DOUBLE * s.y + (1 - {ALPHA}::DOUBLE) * (h.l + h.b) AS l2
        FROM h JOIN s ON s.g = h.g AND s.t = h.t + 1)
),
fit AS (
  SELECT g, COUNT(*) AS n, MAX(month) AS last_month,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE regr_slope(y, t::DOUBLE) END AS b,
         CASE WHEN COUNT(*) = 1 THEN MAX(y) ELSE regr_intercept(y, t::DOUBLE) END AS a
  FROM s GROUP BY g
)"""


_STEP_MONTH = "strftime(CAST(fit.last_month || '-01' AS DATE) + to_months(CAST(k.step AS INTEGER)), '%Y-%m')"


def _holt_sql(series_sql: str) -> str:
    return f"""
WITH RECURSIVE {_forecast_ctes(series_sql)}
SELECT fit.g, CAST(k.step AS INTEGER) AS step, {_STEP_MONTH} AS month, h.l + k.step * h.b AS holt_forecast
FROM fit JOIN h ON h.g = fit.g AND h.t = fit.n - 1, range(1, {HORIZON + 1}) k(step)
"""


def _trend_sql(series_sql: str) -> str:
    return f"""
WITH RECURSIVE {_forecast_ctes(series_sql)}
SELECT fit.g, CAST(k.step AS INTEGER) AS step, {_STEP_MONTH} AS month,
       fit.a + fit.b * (fit.n - 1 + k.step) AS linear_trend_forecast
FROM fit, range(1, {HORIZON + 1}) k(step)
"""


def _table_sql(series_sql: str) -> str:
    return f"""
SELECT h.g, h.month, round_even(h.holt_forecast * 100, 0) / 100 AS holt_forecast,
       round_even(t.linear_trend_forecast * 100, 0) / 100 AS linear_trend_forecast
FROM ({_holt_sql(series_sql)}) h JOIN ({_trend_sql(series_sql)}) t ON h.g = t.g AND h.step = t.step
"""


_SERIES_SQL = f"""
SELECT 0 AS g, ROW_NUMBER() OVER (ORDER BY month) - 1 AS t, month, CAST(revenue AS DOUBLE) AS y
FROM ({TRIMMED_MONTHLY_REVENUE_SQL})
"""

# Each category's series drops that category's own first and last month.
_CATEGORY_SERIES_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_BY_CATEGORY_SQL}),
e AS (SELECT category, MIN(month) AS lo, MAX(month) AS hi FROM m GROUP BY category)
SELECT m.category AS g, ROW_NUMBER() OVER (PARTITION BY m.category ORDER BY m.month) - 1 AS t, m.month,
       CAST(m.revenue AS DOUBLE) AS y
FROM m JOIN e ON m.category = e.category AND m.month > e.lo AND m.month < e.hi
"""

HOLT_FORECAST_SQL = f"SELECT step, month, holt_forecast FROM ({_holt_sql(_SERIES_SQL)})"

TREND_FORECAST_SQL = f"SELECT step, month, linear_trend_forecast FROM ({_trend_sql(_SERIES_SQL)})"

FORECAST_TABLE_SQL = f"SELECT month, holt_forecast, linear_trend_forecast FROM ({_table_sql(_SERIES_SQL)})"

CATEGORY_FORECASTS_SQL = f"""
SELECT g AS category, month, holt_forecast, linear_trend_forecast FROM ({_table_sql(_CATEGORY_SERIES_SQL)})
"""

FORECAST_ACCURACY_SQL = f"""
WITH RECURSIVE {_forecast_ctes(_SERIES_SQL)}
SELECT CAST(COUNT(*) AS BIGINT) AS n_months,
       round_even(AVG(s.y) * 100, 0) / 100 AS mean_revenue,
       round_even(MAX(fit.b) * 100, 0) / 100 AS trend_slope,
       round_even(AVG(abs(s.y - h.f)) * 100, 0) / 100 AS holt_mae,
       round_even(sqrt(AVG((s.y - h.f) * (s.y - h.f))) * 100, 0) / 100 AS holt_rmse,
       round_even(AVG(abs(s.y - (fit.a + fit.b * s.t))) * 100, 0) / 100 AS trend_mae
FROM s JOIN h ON s.g = h.g AND s.t = h.t JOIN fit ON fit.g = s.g
GROUP BY s.g
"""
