"""Order attribution, line quarantine, review summary and the win-back list."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality, reviews, traffic
from shoplens.plans import jobs, stages
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_attribution_matches_duckdb(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    got = stages.order_attribution(spark, folder, str(tmp_path))
    assert_same_rows(got, duck_for(folder).sql(traffic.ORDER_ATTRIBUTION_SQL).df(), ["order_id"])
    channels = spark.read.parquet(f"{tmp_path}/channels").agg(F.sum("orders"), F.sum("revenue")).first()
    assert channels[0] == got.count()
    assert abs(channels[1] - jobs.monthly_revenue(spark, folder).agg(F.sum("revenue")).first()[0]) < 0.01


def test_last_visit_is_carried_over_months_and_ties_go_to_the_higher_session(spark):
    t = dt.datetime
    orders = spark.createDataFrame(
        [(1, 7, t(2024, 3, 5), "completed"), (2, 7, t(2024, 1, 1), "completed"), (3, None, t(2024, 3, 5), "completed"),
         (4, 7, t(2024, 3, 6), "pending"), (5, 7, None, "completed")],
        "order_id long, customer_id long, order_date timestamp_ntz, status string")
    visits = spark.createDataFrame(
        [(10, 7, t(2024, 1, 1), None), (11, 7, t(2024, 1, 1), "email"), (11, 7, t(2024, 1, 1), "email"),
         (12, 7, t(2024, 3, 5, 0, 0, 1), "direct"), (13, None, t(2024, 1, 1), "direct")],
        "session_id long, customer_id long, started_at timestamp_ntz, channel string")
    lines = spark.createDataFrame([(1, 2, Decimal("5.00"), Decimal("0.10")), (1, None, Decimal("5.00"), Decimal("0.10"))],
                                  "order_id long, quantity int, unit_price decimal(12,2), discount decimal(4,2)")
    got = {r.order_id: r for r in traffic.attribute_orders(orders, lines, visits).collect()}
    assert {k: r.session_id for k, r in got.items()} == {1: 11, 2: 11, 3: None, 5: None}
    assert got[1].order_value == 9 and got[2].order_value == 0


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_quarantine_matches_duckdb_and_loses_no_line(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    got = stages.order_line_quarantine(spark, folder, str(tmp_path))
    expected = duck_for(folder).sql(
        f"SELECT * REPLACE (array_to_string(reasons, ',') AS reasons) FROM ({quality.ORDER_LINE_QUARANTINE_SQL})").df()
    assert_same_rows(got.withColumn("reasons", F.concat_ws(",", "reasons")), expected, ["order_item_id"])
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    whole = spark.read.parquet(f"{folder}/order_lines.parquet")
    assert accepted.columns == whole.columns
    assert accepted.count() + got.count() == whole.count()


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_review_summary_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(reviews.REVIEW_SUMMARY_SQL).df()
    assert_same_rows(jobs.review_summary(spark, folder), expected, ["category", "month"])


def test_win_back_list_agrees_with_the_reports_it_draws_on(spark, sf_mid):
    got = jobs.reactivation_list(spark, sf_mid).toPandas().set_index("customer_id")
    segments = jobs.rfm_segments(spark, sf_mid).toPandas()
    segments["email"] = segments["email"].str.strip().str.lower()
    wanted = segments[segments["segment"].isin(["At Risk (High Value)", "Hibernating/Lost"]) & (segments["email"].fillna("") != "")]
    values = jobs.cltv(spark, sf_mid).toPandas()[["customer_id", "predicted_cltv"]]
    wanted = wanted.merge(values, how="left", on="customer_id").sort_values(
        ["predicted_cltv", "customer_id"], ascending=[False, True], na_position="last").drop_duplicates("email")
    assert sorted(got.index) == sorted(wanted["customer_id"])
    first = jobs.recommendations(spark, sf_mid).filter("rank = 1").toPandas().set_index("customer_id")["product_id"]
    offered = got["offer_product_id"].dropna()
    assert (offered == first.reindex(offered.index)).all()
    assert set(got.index) - set(offered.index) == set(got.index) - set(first.index)
