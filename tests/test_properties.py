"""Properties that hold whatever the data: idempotent cleaning, symmetric similarity, no re-recommendation,
and results that do not depend on the number of shuffle partitions."""

import contextlib

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, ranking
from shoplens.plans import jobs
from shoplens.sources.tables import ShopTables


@contextlib.contextmanager
def shuffle_partitions(spark, n):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_cleaning_cleaned_contacts_changes_nothing(spark, request, which):
    legacy = ShopTables(spark, request.getfixturevalue(which)).legacy
    once = cleaning.clean_contacts(legacy)
    # Back to the export's text columns, dates written in the first accepted format.
    as_export = once.select(
        "row_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("email_addr"),
        F.date_format("signup_date", "yyyy-MM-dd").alias("signup_dt"),
        F.col("city").alias("home_city"),
        "marketing_segment",
    )
    twice = cleaning.clean_contacts(as_export)
    # A row whose every field step 4 turned to NULL (say an email 'none' and nothing else) is blank the
    # second time and dropped by step 2; every other row must come back unchanged.
    fields = ["name", "email", "signup_date", "city", "marketing_segment"]
    blank_after_once = once.filter(" AND ".join(f"{c} IS NULL" for c in fields))
    expected = sorted(once.join(blank_after_once.select("row_id"), "row_id", "left_anti").collect())
    assert sorted(twice.collect()) == expected


def test_item_similarity_is_symmetric(spark, sf_mid):
    sim = jobs.item_similarity(spark, sf_mid)
    mirrored = sim.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"),
                          "common_customers", "similarity")
    assert sim.exceptAll(mirrored).count() == 0 and mirrored.exceptAll(sim).count() == 0
    assert sim.filter("product_id = other_product_id").count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_nothing_already_bought_is_recommended(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = jobs.recommendations(spark, folder)
    bought = jobs.interactions(spark, folder)
    assert recs.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0
    scores = jobs.recommendation_scores(spark, folder)
    assert scores.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0


@pytest.mark.parametrize("name", ["rfm_scores", "rfm_segments", "cltv_ranking", "cltv_summary", "basket_rules",
                                  "top_basket_pairs", "category_affinity", "recommendations", "similar_items",
                                  "cohort_retention", "near_duplicate_names", "legacy_customer_match",
                                  "distribution_histograms", "iqr_price_outliers", "ntile_price_outliers",
                                  "top_customers", "forecast_table", "revenue_risk_bands",
                                  "revenue_risk_bands_by_category", "web_visit_sessions"])
def test_results_do_not_depend_on_the_partition_count(spark, sf_mid, name):
    job = getattr(jobs, name)
    results = []
    for n in (3, 17):
        with shuffle_partitions(spark, n):
            results.append(sorted(job(spark, sf_mid).collect(), key=repr))
    assert results[0] == results[1]


def test_bucketed_ranks_do_not_depend_on_the_partition_count(spark, sf_mid):
    lines = ShopTables(spark, sf_mid).lines.select("order_item_id", "unit_price")
    results = []
    for n in (4, 13):
        with shuffle_partitions(spark, n):
            # A small bucket size forces many buckets, so the offsets carry across bucket edges.
            ranked = ranking.global_rank(lines, [F.col("unit_price"), F.col("order_item_id")])
            results.append(sorted(ranked.collect()))
    assert results[0] == results[1]
    assert [r.rank for r in sorted(results[0], key=lambda r: r.rank)] == list(range(1, len(results[0]) + 1))
