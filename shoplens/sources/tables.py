"""Declared schemas of the shop's tables and raw exports, and their readers.

Every table is read with its declared schema, so a file whose types drift
fails at the scan rather than deep inside a job. The declarations also carry
what the table documentation promises: columns that are never NULL and the
primary key (the first column, when it is promised unique).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(4, 2)

SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", T.LongType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("signup_date", T.DateType()),
    ),
    "shop_products": _schema(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("unit_price", MONEY),
        ("cost", MONEY),
        ("weight_grams", T.IntegerType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("payment_method", T.StringType()),
    ),
    "order_lines": _schema(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", FRACTION),
    ),
    "product_reviews": _schema(
        ("review_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("review_text", T.StringType()),
        ("review_date", T.TimestampNTZType()),
    ),
    "web_visits": _schema(
        ("session_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("started_at", T.TimestampNTZType()),
        ("duration_s", T.IntegerType()),
        ("page_views", T.IntegerType()),
        ("channel", T.StringType()),
    ),
    # The legacy CRM export: every exported field is text; row_id is the file position.
    "legacy_contacts": _schema(
        ("row_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("email_addr", T.StringType()),
        ("signup_dt", T.StringType()),
        ("home_city", T.StringType()),
        ("marketing_segment", T.StringType()),
    ),
    "supplier_catalog": _schema(
        ("SKU", T.LongType()),
        ("item_name", T.StringType()),
        ("dept", T.StringType()),
        ("list_price_usd", T.DoubleType()),
        ("supplier_cost", T.DoubleType()),
        ("in_stock_units", T.IntegerType()),
    ),
}

# Columns the table documentation promises are never NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "shop_customers": ("customer_id", "name", "country", "signup_date"),
    "shop_products": ("product_id", "name", "category", "unit_price"),
    "shop_orders": ("order_id", "order_date", "status"),
    "order_lines": ("order_item_id", "order_id", "product_id", "unit_price"),
    "product_reviews": ("review_id", "customer_id", "product_id", "review_date"),
    "web_visits": ("session_id", "started_at", "page_views"),
    "legacy_contacts": ("row_id",),
    "supplier_catalog": ("SKU", "item_name", "dept", "list_price_usd", "supplier_cost", "in_stock_units"),
}

# Tables whose first column is promised unique; that column is the primary key.
PRIMARY_KEY: dict[str, str] = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "order_lines": "order_item_id",
    "product_reviews": "review_id",
    "legacy_contacts": "row_id",
    "supplier_catalog": "SKU",
}

# The six tables of the operational database, then the two raw exports.
SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "order_lines", "product_reviews", "web_visits")
RAW_EXPORTS = ("legacy_contacts", "supplier_catalog")
ALL_TABLES = SHOP_TABLES + RAW_EXPORTS

# The five exported text fields of the legacy contact list, in export order.
LEGACY_FIELDS = ("customer_name", "email_addr", "signup_dt", "home_city", "marketing_segment")

# Header names of the raw CSV exports mapped to the canonical column names.
LEGACY_CSV_HEADERS = {
    "Customer Name": "customer_name",
    "EMAIL_ADDR": "email_addr",
    "Signup_Dt": "signup_dt",
    "Home City": "home_city",
    "Marketing Segment": "marketing_segment",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass
class ShopTables:
    """The eight inputs of one source folder, each read lazily on first use."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("product_reviews")

    @cached_property
    def visits(self) -> DataFrame:
        return self.table("web_visits")

    @cached_property
    def legacy(self) -> DataFrame:
        return self.table("legacy_contacts")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("supplier_catalog")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ALL_TABLES}


def scan_query(spark: SparkSession, sql: str, date_cols: tuple[str, ...] = (),
               views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over registered views and parse the named text columns as dates (unparseable -> NULL).

    `views` registers DataFrames as temporary views first, under their keys.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    out = spark.sql(sql)
    return out.withColumns({c: F.coalesce(F.col(c).try_cast("timestamp_ntz"), F.col(c).try_cast("date")
                                          .cast("timestamp_ntz")) for c in date_cols})
