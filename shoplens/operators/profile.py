"""Table profiling: sizes, missing cells, exact duplicates, schemas, value lists and counts.

Each profile is one aggregate pass per table (partial aggregation happens
map-side), and per-table results are stacked with unionByName.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numbers import ratio_round
from shoplens.sources.tables import ALL_TABLES, NOT_NULL, PRIMARY_KEY, SCHEMAS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeated rows included."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ])


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, stored columns and surplus exact-duplicate rows (NULL equals NULL) per table."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
        ))
    return _union(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing (NULL) count and percent of rows, 2 places ties to even, for every column of every table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)],
        )
        pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', `_m{i}`" for i, c in enumerate(df.columns))
        long = counts.selectExpr("_rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, missing)")
        frames.append(long.select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("missing").cast("bigint").alias("missing"),
            ratio_round(F.col("missing") * 100, F.col("_rows"), 2).alias("missing_pct"),
        ))
    return _union(frames)


def schema_catalog(spark: SparkSession, tables: Mapping[str, DataFrame],
                   not_null: Mapping[str, Sequence[str]], primary_key: Mapping[str, str]) -> DataFrame:
    """Every column of every table with its position, Spark SQL type and declared flags."""
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((
                name, pos, field.name, field.dataType.simpleString().lower(),
                field.name in set(not_null.get(name, ())),
                pos == 1 and primary_key.get(name) == field.name,
            ))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("not_null", T.BooleanType()),
        T.StructField("primary_key", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def date_ranges(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest non-NULL value of each named date column, shown as timestamps."""
    return _union([
        df.agg(
            F.min(F.col(col)).cast("timestamp_ntz").alias("earliest"),
            F.max(F.col(col)).cast("timestamp_ntz").alias("latest"),
        ).select(F.lit(label).alias("column_name"), "earliest", "latest")
        for label, (df, col) in columns.items()
    ])


def distinct_values(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct values of categorical columns, NULL included as one row."""
    return _union([
        df.select(F.lit(label).alias("column_name"), F.col(col).cast("string").alias("value")).distinct()
        for label, (df, col) in columns.items()
    ])


def value_counts(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Frequencies of each value (as text, NULL its own value) of the named columns."""
    return _union([
        df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(label).alias("column_name"), "value", "n")
        for label, (df, col) in columns.items()
    ])


def top_values(df: DataFrame, col: str, n: int = 10, count_name: str = "n") -> DataFrame:
    """The n most frequent non-NULL values, ties by value ascending."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col).asc())
        .limit(n)
    )


# DuckDB forms of the profiles over the stored tables, used to test the jobs.
TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, COUNT(*) AS n_rows FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
UNION ALL SELECT 'product_reviews', COUNT(*) FROM product_reviews
UNION ALL SELECT 'web_visits', COUNT(*) FROM web_visits
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS n_rows, "
    f"(SELECT COUNT(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ("shop_customers", "shop_products", "shop_orders", "order_lines", "product_reviews",
              "web_visits", "legacy_contacts", "supplier_catalog")
)

DATE_RANGES_SQL = """
SELECT 'signup_date' AS column_name, CAST(MIN(signup_date) AS TIMESTAMP) AS earliest,
       CAST(MAX(signup_date) AS TIMESTAMP) AS latest FROM shop_customers
UNION ALL
SELECT 'order_date', MIN(order_date), MAX(order_date) FROM shop_orders
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'status' AS column_name, status AS value FROM shop_orders
UNION ALL SELECT DISTINCT 'payment_method', payment_method FROM shop_orders
UNION ALL SELECT DISTINCT 'category', category FROM shop_products
UNION ALL SELECT DISTINCT 'gender', gender FROM shop_customers
UNION ALL SELECT DISTINCT 'country', country FROM shop_customers
"""

VALUE_COUNTS_SQL = """
SELECT 'gender' AS column_name, gender AS value, COUNT(*) AS n FROM shop_customers GROUP BY 2
UNION ALL SELECT 'status', status, COUNT(*) FROM shop_orders GROUP BY 2
UNION ALL SELECT 'payment_method', payment_method, COUNT(*) FROM shop_orders GROUP BY 2
UNION ALL SELECT 'rating', CAST(rating AS VARCHAR), COUNT(*) FROM product_reviews GROUP BY 2
"""

TOP_COUNTRIES_SQL = """
SELECT country, COUNT(*) AS customers FROM shop_customers
WHERE country IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def _null_profile_sql() -> str:
    from shoplens.sources.tables import SCHEMAS

    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            m = f"(SELECT COUNT(*) FROM {table} WHERE \"{f.name}\" IS NULL)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {m} AS missing, "
                f"round_even(100.0 * {m} / (SELECT COUNT(*) FROM {table}) * 100, 0) / 100 AS missing_pct"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def _flag_rows_sql() -> str:
    rows = [f"('{t}', '{c}', {str(c in NOT_NULL.get(t, ())).lower()}, {str(PRIMARY_KEY.get(t) == c).lower()})"
            for t in ALL_TABLES for c in SCHEMAS[t].fieldNames()]
    return ",\n       ".join(rows)


# DuckDB form: positions, names and types as stored in each file (DuckDB type names mapped to
# Spark's), with the declared flags; it checks that what the library reads is what is stored.
SCHEMA_CATALOG_SQL = f"""
WITH flags(table_name, column_name, not_null, primary_key) AS (
  VALUES {_flag_rows_sql()}
)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'REAL' THEN 'float'
                        ELSE lower(c.data_type) END AS data_type,
       COALESCE(f.not_null, false) AS not_null, COALESCE(f.primary_key, false) AS primary_key
FROM information_schema.columns c
LEFT JOIN flags f ON f.table_name = c.table_name AND f.column_name = c.column_name
WHERE c.table_name IN ({", ".join(f"'{t}'" for t in ALL_TABLES)})
"""
