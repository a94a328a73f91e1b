"""Customer value operators: hand-worked cases and DuckDB forms."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from shoplens.operators import customers as C
from shoplens.plans import jobs
from tests.conftest import assert_same_rows, duck_for


def test_quintiles_follow_rank_cuts_not_ntile(spark):
    base = spark.createDataFrame(
        [(i, 0, i, Decimal(i)) for i in range(1, 8)], "customer_id long, recency_days long, frequency long, monetary decimal(38,4)"
    )
    rows = {r.customer_id: r for r in C.rfm_scores(base).collect()}
    assert [rows[i].F_score for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    # Equal recency: ranks go by id, so scores still spread, reversed.
    assert [rows[i].R_score for i in range(1, 8)] == [5, 5, 4, 3, 2, 1, 1]
    assert rows[3].RFM_score == "422"


def test_quintile_of_one_customer_is_one(spark):
    base = spark.createDataFrame([(1, 5, 1, Decimal(3))], "customer_id long, recency_days long, frequency long, monetary decimal(38,4)")
    r = C.rfm_scores(base).first()
    assert (r.R_score, r.F_score, r.M_score) == (5, 1, 1)


def test_segment_rules_take_the_first_match(spark):
    scores = [(4, 4, 4), (4, 4, 3), (4, 2, 1), (2, 4, 1), (2, 2, 2), (3, 2, 5)]
    df = spark.createDataFrame(scores, "R_score int, F_score int, M_score int")
    got = [r.segment for r in C.rfm_segments(df).collect()]
    assert got == ["Champions", "Loyal Customers", "New/Promising", "At Risk (High Value)", "Hibernating/Lost",
                   "Needs Attention"]


def _purchases(spark, rows):
    return spark.createDataFrame(
        rows, "order_item_id long, order_id long, customer_id long, order_date timestamp_ntz, product_id long, "
              "quantity int, unit_price decimal(12,2), discount decimal(4,2), line_value decimal(38,4)")


def test_non_buyer_recency_counts_from_signup(spark):
    purchases = _purchases(spark, [(1, 10, 2, dt.datetime(2024, 1, 30, 12), 1, 1, Decimal("5"), Decimal("0"),
                                    Decimal("5"))])
    history = C.purchase_history(purchases)
    metrics = C.rfm_metrics(history)
    custs = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2023, 12, 1))],
                                  "customer_id long, signup_date date")
    rows = {r.customer_id: r for r in C.with_metrics(custs, metrics, history).collect()}
    # Reference date 2024-01-31 12:00; the non-buyer signed up 30.5 days before it.
    assert (rows[1].recency_days, rows[1].frequency, rows[1].monetary) == (30, 0, 0)
    assert (rows[2].recency_days, rows[2].frequency) == (1, 1)


def test_cltv_of_a_worked_case(spark):
    # Monetary 300 over 3 orders, data spanning two years, tenure one year, margin 0.5.
    purchases = _purchases(spark, [
        (1, 10, 1, dt.datetime(2022, 1, 1), 1, 1, Decimal("100"), Decimal("0"), Decimal("100")),
        (2, 11, 9, dt.datetime(2023, 12, 31, 12), 1, 1, Decimal("100"), Decimal("0"), Decimal("100")),
    ])
    seg = spark.createDataFrame([(1, "A", "Champions", 3, Decimal("300"), dt.date(2022, 12, 31) - dt.timedelta(days=0))],
                                "customer_id long, name string, segment string, frequency long, "
                                "monetary decimal(38,4), signup_date date")
    products = spark.createDataFrame([(1, Decimal("10.00"), Decimal("5.00"))],
                                     "product_id long, unit_price decimal(12,2), cost decimal(12,2)")
    r = C.cltv(seg, C.purchase_history(purchases), products).first()
    span = 729 / 365.25
    tenure = max(365 / 365.25, 0.25)
    assert r.predicted_cltv == round(100 * (3 / span) * tenure * 0.5, 2)


CASES = [
    ("rfm_metrics", jobs.rfm_metrics, C.RFM_METRICS_SQL, ["customer_id"]),
    ("rfm_scores", jobs.rfm_scores, C.RFM_SCORES_SQL, ["customer_id"]),
    ("margin_rate", jobs.margin_rate, C.MARGIN_RATE_SQL, None),
    ("rfm_segments", jobs.rfm_segments, C.RFM_SEGMENTS_SQL, ["customer_id"]),
    ("segment_summary", jobs.segment_summary, C.SEGMENT_SUMMARY_SQL, ["segment"]),
    ("cltv", jobs.cltv, C.CLTV_SQL, ["customer_id"]),
    ("cltv_ranking", jobs.cltv_ranking, C.CLTV_RANKING_SQL, ["rank"]),
    ("cltv_summary", jobs.cltv_summary, C.CLTV_SUMMARY_SQL, ["segment"]),
    ("cltv_histogram", jobs.cltv_histogram, C.CLTV_HISTOGRAM_SQL, ["bin"]),
    ("clean_customer_export", jobs.clean_customer_export, C.CLEAN_CUSTOMER_EXPORT_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected, key)


def test_segments_and_summary_agree(spark, sf_mid):
    seg = jobs.rfm_segments(spark, sf_mid).toPandas()
    summary = jobs.segment_summary(spark, sf_mid).toPandas().set_index("segment")
    counts = seg.groupby("segment").size()
    assert counts.to_dict() == summary["n_customers"].to_dict()
    assert len(seg) == duck_for(sf_mid).sql("SELECT COUNT(*) FROM shop_customers").fetchall()[0][0]


def test_cltv_ranking_and_summary_cover_every_buyer(spark, sf_mid):
    values = jobs.cltv(spark, sf_mid).toPandas()
    ranking = jobs.cltv_ranking(spark, sf_mid).toPandas()
    assert sorted(ranking["rank"]) == list(range(1, len(values) + 1))
    ordered = values.sort_values(["predicted_cltv", "customer_id"], ascending=[False, True])
    assert ranking.sort_values("rank")["customer_id"].tolist() == ordered["customer_id"].tolist()
    summary = jobs.cltv_summary(spark, sf_mid).toPandas().set_index("segment")
    assert summary.loc["__overall__", "buyers"] == len(values)
    assert abs(summary.loc["__overall__", "median_cltv"] - round(values["predicted_cltv"].median(), 2)) < 0.006
    hist = jobs.cltv_histogram(spark, sf_mid).toPandas()
    assert hist["n"].sum() == len(values) and len(hist) == 40
