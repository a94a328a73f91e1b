"""Jobs: one function per report, each reading a source folder and returning a DataFrame.

Every job takes (spark, source_dir), reads the tables it needs with their
declared schemas and composes operators into one lazy plan. Nothing is
collected; the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (
    baskets,
    catalog,
    cleaning,
    cohorts,
    customers,
    forecast,
    master,
    patterns,
    profile,
    quality,
    ranking,
    recommend,
    regression,
    revenue,
    reviews,
    scorecard,
    traffic,
    waits,
)
from shoplens.operators import orders as orders_ops
from shoplens.sources.tables import ALL_TABLES, NOT_NULL, PRIMARY_KEY, SHOP_TABLES, ShopTables, table_path


def _t(spark: SparkSession, source_dir: str) -> ShopTables:
    return ShopTables(spark, source_dir)


# ---------------------------------------------------------------- revenue


def purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.purchase_lines(t.orders, t.lines).withColumn("line_value", F.col("line_value").cast("double"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    out = revenue.order_totals(revenue.purchase_lines(t.orders, t.lines))
    return out.withColumn("order_value", F.col("order_value").cast("double"))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.monthly_revenue(t.orders, t.lines)


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.monthly_revenue(t.orders, t.lines, t.products, by_category=True)


def trimmed_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.trim_boundary_periods(monthly_revenue(spark, source_dir)).select("month", "revenue")


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.category_revenue(t.orders, t.lines, t.products)


def aov_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.aov_by_payment(t.orders, t.lines)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return revenue.top_customers(t.customers, t.orders, t.lines)


# ---------------------------------------------------------------- profiling


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return profile.table_row_counts({n: t.table(n) for n in SHOP_TABLES})


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_profile(_t(spark, source_dir).all())


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_profile(_t(spark, source_dir).all())


def schema_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types as stored in the files of the folder."""
    stored = {name: spark.read.parquet(table_path(source_dir, name)) for name in ALL_TABLES}
    return profile.schema_catalog(spark, stored, NOT_NULL, PRIMARY_KEY)


def date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return profile.date_ranges({"signup_date": (t.customers, "signup_date"), "order_date": (t.orders, "order_date")})


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return profile.distinct_values({
        "status": (t.orders, "status"),
        "payment_method": (t.orders, "payment_method"),
        "category": (t.products, "category"),
        "gender": (t.customers, "gender"),
        "country": (t.customers, "country"),
    })


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return profile.value_counts({
        "gender": (t.customers, "gender"),
        "status": (t.orders, "status"),
        "payment_method": (t.orders, "payment_method"),
        "rating": (t.reviews, "rating"),
    })


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.top_values(_t(spark, source_dir).customers, "country", 10, count_name="customers")


def web_visit_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.visit_sessions(_t(spark, source_dir).visits)


def review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reviews.review_summary(t.reviews, t.products)


# ---------------------------------------------------------------- quality


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.range_violations({
        "product_reviews": (t.reviews, "review_id", "rating", quality.RATING_RANGE),
        "order_lines": (t.lines, "order_item_id", "discount", quality.DISCOUNT_RANGE),
        "shop_customers": (t.customers, "customer_id", "age", quality.AGE_RANGE),
    })


def suspect_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.suspect_lines(_t(spark, source_dir).lines)


def negative_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative_margin(_t(spark, source_dir).products)


def iqr_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.iqr_outliers(_t(spark, source_dir).products, "unit_price", "product_id").select(
        "product_id", "unit_price", "lower_bound", "upper_bound")


def ntile_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ntile_outliers(_t(spark, source_dir).products, "unit_price", "product_id")


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_emails(_t(spark, source_dir).customers)


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_lines(_t(spark, source_dir).lines)


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orphan_rows(t.orders, t.customers, "customer_id", "customer_id")


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orphan_lines(t.lines, t.orders, t.products)


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orphan_reviews(t.reviews, t.customers, t.products)


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.referential_integrity(t.customers, t.products, t.orders, t.lines, t.reviews)


def raw_export_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.raw_export_audit(t.legacy, t.catalog, t.products)


# ---------------------------------------------------------------- customer value


def _history(t: ShopTables) -> DataFrame:
    return customers.purchase_history(revenue.purchase_lines(t.orders, t.lines))


def _segments(t: ShopTables, history: DataFrame) -> DataFrame:
    base = customers.with_metrics(
        t.customers.select("customer_id", "name", "email", "signup_date", "city", "country"),
        customers.rfm_metrics(history), history)
    return customers.rfm_segments(customers.rfm_scores(base))


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    metrics = customers.rfm_metrics(_history(_t(spark, source_dir)))
    return metrics.withColumn("monetary", F.col("monetary").cast("double"))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    history = _history(t)
    base = customers.with_metrics(t.customers.select("customer_id", "signup_date"), customers.rfm_metrics(history), history)
    scored = customers.rfm_scores(base.select("customer_id", "recency_days", "frequency", "monetary"))
    return scored.withColumn("monetary", F.col("monetary").cast("double"))


RFM_SEGMENT_COLUMNS = ("customer_id", "name", "email", "signup_date", "city", "country", "recency_days",
                       "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score", "segment")


def segment_table(t: ShopTables, history: DataFrame) -> DataFrame:
    """Every shop customer with metrics, scores and segment, from their purchase history."""
    return _segments(t, history).select(*RFM_SEGMENT_COLUMNS).withColumn("monetary", F.col("monetary").cast("double"))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return segment_table(t, _history(t))


def reorder_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment, how many days pass until the next order."""
    t = _t(spark, source_dir)
    history = _history(t)
    totals = revenue.order_totals(revenue.purchase_lines(t.orders, t.lines))
    return waits.reorder_curves(totals, _segments(t, history), customers.reference_date(history))


def product_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, returns, revenue, profit and ratings of every product."""
    t = _t(spark, source_dir)
    return scorecard.product_scorecard(t.products, t.orders, t.lines, t.reviews)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person from shop customers and cleaned legacy contacts."""
    t = _t(spark, source_dir)
    return master.customer_master(t.customers, cleaning.clean_contacts(t.legacy))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers.segment_summary(_segments(t, _history(t)))


def margin_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.margin_rate(_t(spark, source_dir).products)


def _cltv(t: ShopTables, history: DataFrame) -> DataFrame:
    return customers.cltv(_segments(t, history), history, t.products)


def cltv(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return _cltv(t, _history(t))


def cltv_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cltv_ranking(cltv(spark, source_dir))


def cltv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    history = _history(t)
    return customers.cltv_summary(_cltv(t, history), history, t.products)


def cltv_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cltv_histogram(cltv(spark, source_dir))


def reactivation_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The win-back mailing list: whom to write to, what they are worth and which product to offer."""
    t = _t(spark, source_dir)
    history = _history(t)
    segments = ranking.materialize(_segments(t, history))
    chosen = ranking.materialize(
        customers.reactivation_candidates(segments, customers.cltv(segments, history, t.products)))
    edges = _edges(t)
    scores = recommend.recommendation_scores(
        edges, _similarity(edges), block_rows=recommend.SMALL_BLOCK_ROWS, customers=chosen, best=1)
    offers = recommend.recommendations(scores, t.products, n=1).select(
        "customer_id", F.col("product_id").alias("offer_product_id"), F.col("product_name").alias("offer_product_name"))
    return chosen.join(offers, "customer_id", "left")


def clean_customer_export(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    history = _history(t)
    return customers.clean_customers(customers.with_metrics(t.customers, customers.rfm_metrics(history), history))


# ---------------------------------------------------------------- cohorts and baskets


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_t(spark, source_dir).customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cohorts.cohort_retention(t.customers, t.orders)


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_retention(spark, source_dir))


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.retention_curve(cohort_retention(spark, source_dir))


def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_pair_counts(_t(spark, source_dir).lines)


def basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_rules(_t(spark, source_dir).lines).select(*baskets.BASKET_RULE_COLUMNS)


def top_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return baskets.top_pairs(baskets.basket_rules(t.lines), t.products)


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return baskets.category_affinity(t.lines, t.products, t.orders)


# ---------------------------------------------------------------- legacy contacts and supplier catalog


def legacy_contact_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_contacts(_t(spark, source_dir).legacy)


def legacy_test_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.test_accounts(_t(spark, source_dir).legacy)


def legacy_unparsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.unparsed_dates(_t(spark, source_dir).legacy)


def near_duplicate_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.near_duplicate_names(cleaning.clean_contacts(_t(spark, source_dir).legacy))


def legacy_customer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cleaning.customer_match(cleaning.clean_contacts(t.legacy), t.customers)


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cleaning.cleaning_funnel(t.legacy, t.customers)


def supplier_catalog_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.clean_catalog(_t(spark, source_dir).catalog)


def catalog_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.price_comparison(catalog.clean_catalog(t.catalog), t.products)


def supplier_only_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.supplier_only_skus(t.catalog, t.products)


def overlapping_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.overlapping_skus(t.catalog, t.products)


def catalog_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return catalog.catalog_reconciliation(t.catalog, t.products)


# ---------------------------------------------------------------- order export


def clean_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders_ops.clean_orders(t.lines, t.orders, t.products)


def order_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_ops.order_mix(clean_order_export(spark, source_dir))


def distribution_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders_ops.distribution_histograms(t.customers, orders_ops.clean_orders(t.lines, t.orders, t.products))


# ---------------------------------------------------------------- regression


def _spend_features(t: ShopTables) -> DataFrame:
    return regression.spend_features(t.customers, t.orders, revenue.purchase_lines(t.orders, t.lines))


def spend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _spend_features(_t(spark, source_dir))


def spend_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = _spend_features(_t(spark, source_dir))
    return regression.ols(feats, "monetary", ["age", "frequency", "recency_days"])


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return regression.price_elasticity(regression.elasticity_lines(t.lines, t.products, t.orders))


# ---------------------------------------------------------------- recommendations


def _edges(t: ShopTables) -> DataFrame:
    """Interactions, checkpointed: the recommender reads them several times (pairs, counts, scores)."""
    return ranking.materialize(recommend.interactions(revenue.purchase_lines(t.orders, t.lines)))


def interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return recommend.interactions(revenue.purchase_lines(t.orders, t.lines))


def interaction_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.interaction_stats(_edges(_t(spark, source_dir)))


def item_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.item_similarity(_edges(_t(spark, source_dir)))


def _similarity(edges: DataFrame) -> DataFrame:
    """Item similarity, checkpointed: later steps start from its rows."""
    return ranking.materialize(recommend.item_similarity(edges))


def recommendation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    edges = _edges(_t(spark, source_dir))
    return recommend.recommendation_scores(edges, _similarity(edges))


def similar_items(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return recommend.similar_items(recommend.item_similarity(_edges(t)), t.products)


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    edges = _edges(t)
    scores = recommend.recommendation_scores(edges, _similarity(edges), best=recommend.TOP_N)
    return recommend.recommendations(scores, t.products)


def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more products bought together, as candidates for bundle offers."""
    return patterns.product_bundles(_t(spark, source_dir).lines)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """What many customers buy after what."""
    t = _t(spark, source_dir)
    return patterns.purchase_sequences(revenue.purchase_lines(t.orders, t.lines))


# ---------------------------------------------------------------- forecasts and revenue ranges


def _trimmed(t: ShopTables) -> DataFrame:
    return revenue.trim_boundary_periods(revenue.monthly_revenue(t.orders, t.lines)).select("month", "revenue")


def _trimmed_by_category(t: ShopTables, keep_short: bool = False) -> DataFrame:
    monthly = revenue.monthly_revenue(t.orders, t.lines, t.products, by_category=True)
    return revenue.trim_boundary_periods(monthly, by=["category"], keep_short=keep_short).select(
        "category", "month", "revenue")


def holt_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.holt_forecast(_trimmed(_t(spark, source_dir)))


def trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.trend_forecast(_trimmed(_t(spark, source_dir)))


def forecast_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_table(_trimmed(_t(spark, source_dir)))


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(_trimmed(_t(spark, source_dir)))


def category_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_table(_trimmed_by_category(_t(spark, source_dir)), by=["category"])


def _risk_series(t: ShopTables) -> DataFrame:
    monthly = revenue.monthly_revenue(t.orders, t.lines)
    return revenue.trim_boundary_periods(monthly, keep_short=True).select("month", "revenue")


def revenue_risk_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.revenue_risk_bands(_risk_series(_t(spark, source_dir)))


def revenue_risk_bands_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.revenue_risk_bands(_trimmed_by_category(_t(spark, source_dir), keep_short=True), by=["category"])


def simulated_revenue_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.simulated_revenue_histogram(_risk_series(_t(spark, source_dir)))
