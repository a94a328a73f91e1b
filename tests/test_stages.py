"""Stages write their tables and summaries; the full run stops at a failure and resumes after it."""

import json
import os
import tempfile

import pytest

from shoplens.plans import jobs, stages
from tests.conftest import assert_same_rows, duck_for


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _json_doc(folder):
    files = [f for f in os.listdir(folder) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        return json.loads(fh.readline())


def test_audit_writes_one_report(spark, sf_mid, out_dir):
    metrics = stages.data_audit(spark, sf_mid, out_dir).toPandas()
    got = {(r.section, r.metric): r.value for r in metrics.itertuples()}
    assert got[("order_lines", "rows")] == jobs.table_row_counts(spark, sf_mid).filter(
        "table_name = 'order_lines'").first().n_rows
    integrity = {r.check_name: r.orphans for r in jobs.referential_integrity(spark, sf_mid).collect()}
    for k, v in integrity.items():
        assert got[("integrity", k)] == v
    assert got[("legacy_contacts", "columns")] == 6
    doc = _json_doc(os.path.join(out_dir, "report"))
    assert set(doc) == {"metrics", "value_counts", "price_fences", "price_outliers"}
    assert len(doc["metrics"]) == len(metrics)


def test_cleaning_stage_writes_everything(spark, sf_mid, out_dir):
    cleaned = stages.legacy_contact_cleaning(spark, sf_mid, out_dir)
    assert cleaned.count() == jobs.legacy_contact_cleaning(spark, sf_mid).count()
    for sub in ("contacts", "near_duplicate_names", "customer_match"):
        assert os.path.isdir(os.path.join(out_dir, sub))
    doc = _json_doc(os.path.join(out_dir, "cleaning_funnel"))
    assert len(doc["near_duplicate_examples"]) <= 10 and len(doc["funnel"]) == 1


def test_funnel_stage_writes_its_report_and_counts_as_the_job(spark, odd_dir, out_dir):
    funnel = stages.cleaning_funnel(spark, odd_dir, out_dir)
    want = jobs.cleaning_funnel(spark, odd_dir)
    assert funnel.columns == want.columns
    assert funnel.collect() == want.collect()
    doc = _json_doc(os.path.join(out_dir, "cleaning_funnel"))
    assert doc["funnel"][0]["near_duplicate_pairs"] == funnel.first().near_duplicate_pairs
    examples = doc["near_duplicate_examples"]
    assert len(examples) == min(10, funnel.first().near_duplicate_pairs)
    assert [(e["row_id_a"], e["row_id_b"]) for e in examples] == sorted((e["row_id_a"], e["row_id_b"]) for e in examples)


def test_full_run_resumes_after_a_failure(spark, sf_small, out_dir):
    calls = []

    def ok(name):
        def run(spark_, src, folder):
            calls.append(name)
            spark_.range(3).write.mode("overwrite").parquet(folder)
            return spark_.range(3)
        return run

    def broken(spark_, src, folder):
        calls.append("b")
        raise RuntimeError("made-up failure for the test")

    plan = (("a", ok("a")), ("b", broken), ("c", ok("c")))
    first = {r.stage: r.status for r in stages.full_analytics_run(spark, sf_small, out_dir, plan).collect()}
    assert first == {"a": "done", "b": "failed", "c": "not run"}
    plan = (("a", ok("a")), ("b", ok("b")), ("c", ok("c")))
    second = {r.stage: r.status for r in stages.full_analytics_run(spark, sf_small, out_dir, plan).collect()}
    assert second == {"a": "skipped", "b": "done", "c": "done"}
    assert calls == ["a", "b", "b", "c"]


def test_every_stage_runs_on_the_smallest_tables(spark, sf_small, out_dir):
    status = stages.full_analytics_run(spark, sf_small, out_dir).collect()
    assert [r.status for r in status] == ["done"] * 7, [(r.stage, r.error) for r in status]
    assert len(stages.STAGES) == 7


def test_audit_metrics_agree_with_the_single_checks(spark, odd_dir):
    from shoplens.operators.audit import data_audit
    from shoplens.sources.tables import ShopTables

    got = {(r.section, r.metric): r.value for r in data_audit(ShopTables(spark, odd_dir).all()).collect()}
    nulls = jobs.null_profile(spark, odd_dir).collect()
    for r in nulls:
        key = (r.table_name, f"missing_{r.column_name}")
        assert got.get(key, 0) == r.missing
    suspect = jobs.suspect_lines(spark, odd_dir).toPandas()
    assert got[("order_lines", "return_lines")] == int(suspect.is_return.sum())
    assert got[("order_lines", "zero_price_lines")] == int(suspect.is_free.sum())
    ranges = jobs.range_violations(spark, odd_dir).toPandas()
    assert got[("product_reviews", "rating_out_of_range")] == int((ranges.column_name == "rating").sum())
    assert got[("shop_customers", "age_out_of_range")] == int((ranges.column_name == "age").sum())
    prof = {r.table_name: r for r in jobs.table_profile(spark, odd_dir).collect()}
    for name, row in prof.items():
        assert got[(name, "rows")] == row.n_rows and got[(name, "columns")] == row.n_columns
        assert got[(name, "exact_duplicate_rows")] == row.duplicate_rows
    assert got[("shop_products", "unit_price_outliers")] == jobs.iqr_price_outliers(spark, odd_dir).count()
    audit_row = jobs.raw_export_audit(spark, odd_dir).first()
    assert got[("legacy_contacts", "missing_email")] == audit_row.missing_email
    assert got[("supplier_catalog", "skus_not_in_products")] == audit_row.skus_not_in_products


RUN_CASES = [
    ("data_audit", stages.DATA_AUDIT_SQL, ["section", "metric"]),
    ("retention_and_baskets_run", stages.RETENTION_AND_BASKETS_RUN_SQL, ["cohort_month"]),
    ("customer_value_run", stages.CUSTOMER_VALUE_RUN_SQL, ["customer_id"]),
    ("spend_regression_run", stages.SPEND_REGRESSION_RUN_SQL, ["term"]),
    ("recommendation_run", stages.RECOMMENDATION_RUN_SQL, ["product_id", "rank"]),
    ("revenue_forecast_run", stages.REVENUE_FORECAST_RUN_SQL, ["month"]),
]


@pytest.mark.parametrize("name,sql,key", RUN_CASES, ids=[c[0] for c in RUN_CASES])
def test_stage_returns_match_duckdb(spark, sf_mid, out_dir, name, sql, key):
    got = getattr(stages, name)(spark, sf_mid, out_dir)
    assert_same_rows(got, duck_for(sf_mid).sql(sql).df(), key)


def test_named_checks_keep_a_zero_while_clean_columns_drop_out(spark):
    from pyspark.sql import functions as F

    from shoplens.operators import audit

    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, email_addr string")
    rows = {r.metric: r.value for r in audit.row_checks("t", df, {"missing_email": F.lit(False)}).collect()}
    assert rows == {"rows": 2, "columns": 2, "missing_email_addr": 1, "missing_email": 0}
