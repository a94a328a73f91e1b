"""Order export, regression, recommender and forecast jobs: DuckDB forms, NumPy fits and worked cases."""

import numpy as np
import pandas as pd
import pytest

from shoplens.operators import forecast as FC
from shoplens.operators import regression as RG
from shoplens.plans import jobs


def test_spend_regression_matches_numpy(spark, sf_mid):
    feats = jobs.spend_features(spark, sf_mid).toPandas()
    x = np.column_stack([np.ones(len(feats)), feats[["age", "frequency", "recency_days"]].to_numpy(float)])
    y = feats["monetary"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = float(((y - x @ beta) ** 2).sum())
    se = np.sqrt(np.diag(rss / (len(y) - 4) * np.linalg.inv(x.T @ x)))
    got = jobs.spend_regression(spark, sf_mid).toPandas().set_index("term")
    assert list(got.index) == ["intercept", "age", "frequency", "recency_days"]
    assert np.allclose(got["beta"].to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(got["std_error"].to_numpy(), se, rtol=1e-6)
    r2 = 1 - rss / float(((y - y.mean()) ** 2).sum())
    assert abs(got["r2"].iloc[0] - r2) < 1e-9 and (got["n"] == len(y)).all()


def test_regression_of_too_few_rows_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "y double, x double")
    rows = RG.ols(df, "y", ["x"]).collect()
    assert [r.beta for r in rows] == [None, None] and rows[0].n == 2


def _series(spark, values):
    months = [f"2024-{i + 1:02d}" for i in range(len(values))]
    return spark.createDataFrame(list(zip(months, [float(v) for v in values])), "month string, revenue double")


def test_holt_and_trend_of_a_worked_case(spark):
    s = _series(spark, [100, 120, 130, 170])
    st = FC.holt_state(s).first()
    assert round(st.level, 2) == 161.12 and round(st.trend, 3) == 20.384
    h = FC.holt_forecast(s).orderBy("step").first()
    assert round(h.holt_forecast, 3) == 181.504 and h.month == "2024-05"
    acc = FC.forecast_accuracy(s).first()
    assert (acc.holt_mae, acc.holt_rmse, acc.trend_mae, acc.trend_slope) == (6.2, 8.93, 5.5, 22.0)
    t = FC.trend_forecast(s).orderBy("step").first()
    assert round(t.linear_trend_forecast, 6) == 185.0


def test_single_month_series(spark):
    s = _series(spark, [50])
    assert [r.holt_forecast for r in FC.holt_forecast(s).orderBy("step").collect()] == [50.0] * 6
    assert [r.linear_trend_forecast for r in FC.trend_forecast(s).orderBy("step").collect()] == [50.0] * 6
    r = FC.revenue_risk_bands(s).first()
    assert r.historical_monthly_std is None and r.sim_mean is None


def test_risk_bands_of_a_constant_series(spark):
    r = FC.revenue_risk_bands(_series(spark, [100] * 5)).first()
    assert (r.sim_mean, r.sim_p10, r.sim_p50, r.sim_p90) == (1200.0, 1200.0, 1200.0, 1200.0)


def test_risk_bands_match_the_true_distribution(spark):
    s = _series(spark, [200, 260, 180, 240, 300, 220])
    r = FC.revenue_risk_bands(s).first()
    mu, sd = np.mean([200, 260, 180, 240, 300, 220]), np.std([200, 260, 180, 240, 300, 220], ddof=1)
    rng = np.random.default_rng(0)
    ref = np.maximum(rng.normal(mu, sd, (400_000, 12)), 0).sum(axis=1)
    for got, want in [(r.sim_mean, ref.mean()), (r.sim_p10, np.quantile(ref, 0.1)),
                      (r.sim_p50, np.quantile(ref, 0.5)), (r.sim_p90, np.quantile(ref, 0.9))]:
        assert abs(got - want) / want < 0.02
    again = FC.revenue_risk_bands(s.repartition(3)).first()
    assert again == r


def test_category_forecasts_cover_every_category(spark, sf_mid):
    got = jobs.category_forecasts(spark, sf_mid).toPandas()
    assert (got.groupby("category").size() == 6).all()
    bands = jobs.revenue_risk_bands_by_category(spark, sf_mid).toPandas()
    assert set(bands["category"]) >= set(got["category"])


def test_scan_query_parses_dates(spark):
    from shoplens.sources.tables import scan_query

    df = spark.createDataFrame([("2024-01-02", "x"), ("junk", "y")], "d string, v string")
    rows = scan_query(spark, "SELECT d, v FROM raw_dates", ("d",), {"raw_dates": df}).collect()
    assert str(rows[0].d) == "2024-01-02 00:00:00" and rows[1].d is None
