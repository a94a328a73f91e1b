"""Analysis stages: each computes its results, writes them as tables and a summary, and returns one of them.

Every stage takes (spark, source_dir) and an optional output folder; without
one, outputs go to a fresh folder under the shared checkpoint folder that the
cluster names in spark.checkpoint.dir. Each stage returns its main table read
back from what it wrote, so the result's lineage starts at the written files.

full_analytics_run runs the seven stages in order, stops at the first one that
fails and, run again on the same output folder, resumes from that stage: a
stage that completed left a marker and is skipped.
"""

from __future__ import annotations

import hashlib
import traceback
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import (
    audit,
    baskets,
    catalog,
    cleaning,
    cohorts,
    customers,
    forecast,
    linking,
    orders,
    prices,
    profile,
    quality,
    reach,
    recommend,
    regression,
    repurchase,
    revenue,
    traffic,
)
from shoplens.operators.ranking import materialize
from shoplens.plans import jobs
from shoplens.sources.exports import import_contact_csv, write_contact_csv
from shoplens.sources.sinks import read_back, run_folder, write_report, write_table
from shoplens.sources.tables import ShopTables, table_path
from shoplens.streaming.daily_sales import update_daily_sales

EXAMPLE_PAIRS = 10
SUMMARY_PAIRS = 5

# DuckDB forms of what the stages return, used to test them: each returns the table of one report.
DATA_AUDIT_SQL = audit.DATA_AUDIT_SQL
RETENTION_AND_BASKETS_RUN_SQL = cohorts.COHORT_MATRIX_SQL
CUSTOMER_VALUE_RUN_SQL = customers.RFM_SEGMENTS_SQL
SPEND_REGRESSION_RUN_SQL = regression.SPEND_REGRESSION_SQL
RECOMMENDATION_RUN_SQL = recommend.SIMILAR_ITEMS_SQL
REVENUE_FORECAST_RUN_SQL = forecast.FORECAST_TABLE_SQL
CONTACT_CSV_EXCHANGE_SQL = "SELECT * FROM legacy_contacts"


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return run_folder(spark, output_dir, name)


def data_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit all eight inputs, read with their declared schemas, and write one nested quality report."""
    out = _out(spark, output_dir, "data_audit")
    t = ShopTables(spark, source_dir)
    tables = t.all()
    metrics = audit.data_audit(tables)
    write_table(metrics, f"{out}/metrics")
    metrics = read_back(spark, f"{out}/metrics")
    fences = quality.iqr_fences(t.products, "unit_price")
    outliers = quality.iqr_outliers(t.products, "unit_price", "product_id").select("product_id", "unit_price")
    counts = profile.value_counts({
        "gender": (t.customers, "gender"), "status": (t.orders, "status"),
        "payment_method": (t.orders, "payment_method"), "rating": (t.reviews, "rating"),
    })
    write_report(spark, {
        "metrics": metrics,
        "value_counts": counts,
        "price_fences": fences,
        "price_outliers": outliers,
    }, f"{out}/report")
    return metrics


def _clean_legacy(spark: SparkSession, source_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write contacts, near-duplicate pairs, the customer match and the funnel report; return contacts and funnel."""
    t = ShopTables(spark, source_dir)
    write_table(cleaning.clean_contacts(t.legacy), f"{out}/contacts")
    cleaned = read_back(spark, f"{out}/contacts")
    write_table(cleaning.near_duplicate_names(cleaned), f"{out}/near_duplicate_names")
    pairs = read_back(spark, f"{out}/near_duplicate_names")
    write_table(cleaning.customer_match(cleaned, t.customers), f"{out}/customer_match")
    matched = read_back(spark, f"{out}/customer_match")
    funnel = cleaning.cleaning_funnel(t.legacy, t.customers, cleaned=cleaned, pairs=pairs, matched=matched)
    examples = pairs.orderBy("row_id_a", "row_id_b").limit(EXAMPLE_PAIRS)
    write_report(spark, {"funnel": funnel, "near_duplicate_examples": examples}, f"{out}/cleaning_funnel")
    return cleaned, funnel


def legacy_contact_cleaning(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the legacy export; write contacts, near-duplicate pairs, the funnel and the customer match."""
    cleaned, _ = _clean_legacy(spark, source_dir, _out(spark, output_dir, "legacy_contact_cleaning"))
    return cleaned


def cleaning_funnel(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the legacy cleaning, writing its tables and the funnel report with example pairs; return the funnel.

    The funnel is counted from the written contacts, pairs and matches.
    """
    _, funnel = _clean_legacy(spark, source_dir, _out(spark, output_dir, "cleaning_funnel"))
    return funnel


def supplier_catalog_cleaning(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the supplier catalog; write it, the price comparison and the reconciliation summary."""
    out = _out(spark, output_dir, "supplier_catalog_cleaning")
    t = ShopTables(spark, source_dir)
    write_table(catalog.clean_catalog(t.catalog), f"{out}/catalog")
    cleaned = read_back(spark, f"{out}/catalog")
    write_table(catalog.price_comparison(cleaned, t.products), f"{out}/catalog_price_comparison")
    write_report(spark, {"catalog_reconciliation": catalog.catalog_reconciliation(t.catalog, t.products)},
                 f"{out}/catalog_reconciliation")
    return cleaned


def clean_order_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean order-line table and return it."""
    out = _out(spark, output_dir, "clean_order_export")
    t = ShopTables(spark, source_dir)
    write_table(orders.clean_orders(t.lines, t.orders, t.products), f"{out}/clean_orders")
    return read_back(spark, f"{out}/clean_orders")


def clean_customer_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean customer table and return it."""
    out = _out(spark, output_dir, "clean_customer_export")
    write_table(jobs.clean_customer_export(spark, source_dir), f"{out}/clean_customers")
    return read_back(spark, f"{out}/clean_customers")


def retention_and_baskets_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write retention and its matrix, labelled top pairs, category affinity and a summary; return the matrix."""
    out = _out(spark, output_dir, "retention_and_baskets_run")
    t = ShopTables(spark, source_dir)
    write_table(cohorts.cohort_retention(t.customers, t.orders), f"{out}/cohort_retention")
    retention = read_back(spark, f"{out}/cohort_retention")
    write_table(cohorts.cohort_matrix(retention), f"{out}/cohort_matrix")
    write_table(baskets.top_pairs(baskets.basket_rules(t.lines), t.products), f"{out}/top_basket_pairs")
    top = read_back(spark, f"{out}/top_basket_pairs")
    write_table(baskets.category_affinity(t.lines, t.products, t.orders), f"{out}/category_affinity")
    write_report(spark, {
        "retention_curve": cohorts.retention_curve(retention),
        "top_pairs": top.filter(F.col("rank") <= SUMMARY_PAIRS),
    }, f"{out}/summary")
    return read_back(spark, f"{out}/cohort_matrix")


def customer_value_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write RFM segments, the segment summary, the lifetime value ranking and a summary; return the segments."""
    out = _out(spark, output_dir, "customer_value_run")
    t = ShopTables(spark, source_dir)
    history = customers.purchase_history(revenue.purchase_lines(t.orders, t.lines))
    write_table(jobs.segment_table(t, history), f"{out}/rfm_segments")
    segments = read_back(spark, f"{out}/rfm_segments")
    write_table(customers.segment_summary(segments), f"{out}/segment_summary")
    values = customers.cltv(segments, history, t.products)
    write_table(customers.cltv_ranking(values), f"{out}/cltv_ranking")
    ranking = read_back(spark, f"{out}/cltv_ranking").drop("rank")
    write_report(spark, {
        "cltv_summary": customers.cltv_summary(ranking, history, t.products),
        "margin": customers.margin_rate(t.products),
    }, f"{out}/summary")
    return segments


def order_attribution(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every completed order with its credited visit, and orders and revenue per channel; return the orders."""
    out = _out(spark, output_dir, "order_attribution")
    t = ShopTables(spark, source_dir)
    write_table(traffic.attribute_orders(t.orders, t.lines, t.visits), f"{out}/orders")
    credited = read_back(spark, f"{out}/orders")
    write_table(traffic.channel_revenue(credited), f"{out}/channels")
    return credited.withColumn("order_value", F.col("order_value").cast("double"))


def order_line_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write accepted order lines and, with their reasons, those that break an audit rule; return the latter."""
    out = _out(spark, output_dir, "order_line_quarantine")
    t = ShopTables(spark, source_dir)
    judged = materialize(quality.line_faults(t.lines, t.orders, t.products))
    write_table(judged.filter(F.size("reasons") == 0).drop("reasons"), f"{out}/accepted")
    write_table(judged.filter(F.size("reasons") > 0), f"{out}/quarantined")
    return read_back(spark, f"{out}/quarantined")


def contact_csv_exchange(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the legacy contacts as CSV files and import them again; malformed records are written apart."""
    out = _out(spark, output_dir, "contact_csv_exchange")
    write_contact_csv(ShopTables(spark, source_dir).legacy, f"{out}/csv")
    contacts, malformed = import_contact_csv(spark, f"{out}/csv", f"{out}/imported")
    write_table(malformed, f"{out}/malformed")
    return contacts


def daily_sales_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the daily totals up to date with all loads of orders and lines that came since the last call."""
    out = _out(spark, output_dir, "daily_sales_feed")
    return update_daily_sales(spark, table_path(source_dir, "shop_orders"), table_path(source_dir, "order_lines"), out)


def visitor_reach(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily sketches of visitors, the reach of every span of months, and the largest error against exact counts."""
    out = _out(spark, output_dir, "visitor_reach")
    t = ShopTables(spark, source_dir)
    write_table(reach.daily_visitors(t.visits), f"{out}/daily_visitors")
    write_table(reach.visitor_reach(read_back(spark, f"{out}/daily_visitors")), f"{out}/reach")
    estimates = read_back(spark, f"{out}/reach")
    write_report(spark, {"error": reach.largest_error(estimates, reach.exact_reach(t.visits))}, f"{out}/summary")
    return estimates


def price_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every priced order line with its price period; return the periods."""
    out = _out(spark, output_dir, "price_history")
    t = ShopTables(spark, source_dir)
    priced = materialize(prices.priced_lines(t.orders, t.lines))
    write_table(prices.daily_prices(priced), f"{out}/daily_prices")
    daily = read_back(spark, f"{out}/daily_prices")
    write_table(prices.lines_with_periods(priced, daily), f"{out}/lines")
    return prices.price_periods(daily)


def recommendation_backtest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test the recommender on every customer's last order; write the hit rates beside those of the most popular products."""
    out = _out(spark, output_dir, "recommendation_backtest")
    t = ShopTables(spark, source_dir)
    write_table(recommend.backtest(revenue.purchase_lines(t.orders, t.lines)), f"{out}/customers")
    tested = read_back(spark, f"{out}/customers")
    write_report(spark, {"hit_rates": recommend.hit_rates(tested)}, f"{out}/summary")
    return tested


def legacy_contact_linking(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Link contacts that no email matches to customers by name and city; write the links and the contacts left over."""
    out = _out(spark, output_dir, "legacy_contact_linking")
    t = ShopTables(spark, source_dir)
    contacts = materialize(linking.unmatched_contacts(cleaning.clean_contacts(t.legacy), t.customers))
    write_table(linking.link_contacts(contacts, t.customers), f"{out}/links")
    links = read_back(spark, f"{out}/links")
    write_table(contacts.join(links, "row_id", "left_anti"), f"{out}/unlinked")
    return links


def repurchase_forecast(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every buyer's chance to buy in the coming 90 days and the error measured on the last 90; return that test."""
    out = _out(spark, output_dir, "repurchase_forecast")
    t = ShopTables(spark, source_dir)
    coming, tested = repurchase.forecast_and_test(revenue.order_totals(revenue.purchase_lines(t.orders, t.lines)))
    write_table(coming, f"{out}/forecast")
    write_table(tested, f"{out}/test")
    tested = read_back(spark, f"{out}/test")
    write_report(spark, {"error": repurchase.forecast_error(tested)}, f"{out}/summary")
    return tested


def spend_regression_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write elasticity, the trimmed monthly series and one summary with the fit and revenue range."""
    out = _out(spark, output_dir, "spend_regression_run")
    t = ShopTables(spark, source_dir)
    write_table(jobs.spend_regression(spark, source_dir), f"{out}/spend_regression")
    fit = read_back(spark, f"{out}/spend_regression")
    write_table(regression.price_elasticity(regression.elasticity_lines(t.lines, t.products, t.orders)),
                f"{out}/price_elasticity")
    monthly = revenue.monthly_revenue(t.orders, t.lines)
    write_table(revenue.trim_boundary_periods(monthly, keep_short=True).select("month", "revenue"),
                f"{out}/trimmed_monthly_revenue")
    series = read_back(spark, f"{out}/trimmed_monthly_revenue")
    write_report(spark, {
        "spend_regression": fit,
        "price_elasticity": read_back(spark, f"{out}/price_elasticity"),
        "revenue_risk_bands": forecast.revenue_risk_bands(series),
    }, f"{out}/summary")
    return fit


def recommendation_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write similar items, recommendations for every buyer and the matrix statistics; return similar items."""
    out = _out(spark, output_dir, "recommendation_run")
    t = ShopTables(spark, source_dir)
    write_table(recommend.interactions(revenue.purchase_lines(t.orders, t.lines)), f"{out}/interactions")
    edges = read_back(spark, f"{out}/interactions")
    write_table(recommend.item_similarity(edges), f"{out}/item_similarity")
    similarity = read_back(spark, f"{out}/item_similarity")
    write_table(recommend.similar_items(similarity, t.products), f"{out}/similar_items")
    scores = recommend.recommendation_scores(edges, similarity, best=recommend.TOP_N)
    write_table(recommend.recommendations(scores, t.products), f"{out}/recommendations")
    write_report(spark, {"interaction_stats": recommend.interaction_stats(edges)}, f"{out}/summary")
    return read_back(spark, f"{out}/similar_items")


def revenue_forecast_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the six-month forecast table and a summary with in-sample accuracy; return the table."""
    out = _out(spark, output_dir, "revenue_forecast_run")
    t = ShopTables(spark, source_dir)
    write_table(revenue.trim_boundary_periods(revenue.monthly_revenue(t.orders, t.lines)).select("month", "revenue"),
                f"{out}/trimmed_monthly_revenue")
    series = read_back(spark, f"{out}/trimmed_monthly_revenue")
    write_table(forecast.forecast_table(series), f"{out}/forecast_table")
    write_report(spark, {"forecast_accuracy": forecast.forecast_accuracy(series)}, f"{out}/summary")
    return read_back(spark, f"{out}/forecast_table")


def cleaning_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean both raw exports: the legacy contacts, then the supplier catalog; return the contacts."""
    out = _out(spark, output_dir, "cleaning_run")
    supplier_catalog_cleaning(spark, source_dir, f"{out}/catalog")
    return legacy_contact_cleaning(spark, source_dir, f"{out}/contacts")


# The seven stages in run order.
STAGES: tuple[tuple[str, Callable[..., DataFrame]], ...] = (
    ("audit", data_audit),
    ("clean", cleaning_run),
    ("retention_and_baskets", retention_and_baskets_run),
    ("customer_value", customer_value_run),
    ("regression", spend_regression_run),
    ("recommend", recommendation_run),
    ("forecast", revenue_forecast_run),
)

STATUS_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _done(spark: SparkSession, marker: str) -> bool:
    try:
        return spark.read.parquet(marker).count() == 1
    except AnalysisException:
        return False


def full_analytics_run(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       stages: tuple[tuple[str, Callable[..., DataFrame]], ...] = STAGES) -> DataFrame:
    """Run every stage in order; stop at the first failure; skip stages a previous run completed.

    Without output_dir the run folder is derived from the source folder, so
    calling again after a stop resumes where it stopped, and calling again
    after a complete run starts a new one. Returns one status
    row per stage: done, skipped (completed earlier), failed or not run.
    """
    if output_dir is None:
        tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
        base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise ValueError("no output folder: pass output_dir or set spark.checkpoint.dir to a shared folder")
        runs, number = f"{base.rstrip('/')}/shoplens-runs/full-{tag}", 1
        while all(_done(spark, f"{runs}-{number}/_done/{name}") for name, _ in stages):
            number += 1
        output_dir = f"{runs}-{number}"
    rows, failed = [], False
    for pos, (name, stage) in enumerate(stages, start=1):
        folder = f"{output_dir}/{name}"
        marker = f"{output_dir}/_done/{name}"
        if failed:
            rows.append((pos, name, "not run", folder, None))
            continue
        if _done(spark, marker):
            rows.append((pos, name, "skipped", folder, None))
            continue
        try:
            stage(spark, source_dir, folder)
        except Exception as exc:
            failed = True
            rows.append((pos, name, "failed", folder, "".join(traceback.format_exception_only(exc)).strip()))
            continue
        spark.range(1).write.mode("overwrite").parquet(marker)
        rows.append((pos, name, "done", folder, None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)
