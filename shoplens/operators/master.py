"""One record per person from shop accounts and cleaned legacy contacts.

Records with the same email are one person, and a record without an email is a
person of its own. Each field takes the first known value, shop accounts before
the legacy contact. "First" is a minimum over (order, value), which is reduced
before the shuffle: an email on a third of all rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import sql_strip, sql_title_case, strip_ws, title_case
from shoplens.operators.cleaning import LEGACY_STEPS_SQL

# Texts in an email field that stand for a missing address.
MISSING_EMAILS = ("", "nan", "none")


def _records(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """All accounts and contacts in one layout; `_order` puts accounts first, each kind by its id."""
    email = F.lower(strip_ws("email"))
    shop = customers.select(
        F.struct(F.lit(0).alias("source"), F.col("customer_id").alias("id")).alias("_order"),
        "customer_id", F.lit(None).cast("bigint").alias("legacy_row_id"), strip_ws("name").alias("name"),
        F.when(~email.isin(*MISSING_EMAILS), email).alias("email"), title_case("city").alias("city"), "signup_date",
        F.lit(None).cast("string").alias("marketing_segment"))
    legacy = contacts.select(
        F.struct(F.lit(1).alias("source"), F.col("row_id").alias("id")).alias("_order"),
        F.lit(None).cast("bigint").alias("customer_id"), F.col("row_id").alias("legacy_row_id"), "name", "email", "city",
        "signup_date", "marketing_segment")
    return shop.unionByName(legacy)


def customer_master(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Merge shop customers and cleaned contacts (at most one for each email) into one row per person.

    `accounts` counts the person's shop customers. The accounts of all rows add up
    to the shop's customers, and every contact is in exactly one row.
    """
    records = _records(customers, contacts)

    def first(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct("_order", column)))[column].alias(column)

    merged = records.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("customer_id").alias("customer_id"), F.max("legacy_row_id").alias("legacy_row_id"),
        F.count("customer_id").alias("accounts"), first("name"), first("city"), first("signup_date"), first("marketing_segment"))
    alone = records.filter(F.col("email").isNull()).withColumn("accounts", F.col("customer_id").isNotNull().cast("bigint"))
    columns = ["customer_id", "legacy_row_id", "accounts", "name", "email", "city", "signup_date", "marketing_segment"]
    return merged.select(*columns).unionByName(alone.select(*columns))


# DuckDB form over the stored tables, used to test the job.
CUSTOMER_MASTER_SQL = f"""
WITH {LEGACY_STEPS_SQL},
r AS (
  SELECT 0 AS source, customer_id AS id, customer_id, NULL::BIGINT AS legacy_row_id, {sql_strip('name')} AS name,
         CASE WHEN lower({sql_strip('email')}) NOT IN ('', 'nan', 'none') THEN lower({sql_strip('email')}) END AS email,
         {sql_title_case('city')} AS city, signup_date, NULL::VARCHAR AS marketing_segment
  FROM shop_customers
  UNION ALL SELECT 1, row_id, NULL, row_id, name, email, city, signup_date, marketing_segment FROM cleaned
)
SELECT MIN(customer_id) AS customer_id, MAX(legacy_row_id) AS legacy_row_id, COUNT(customer_id) AS accounts,
       FIRST(name ORDER BY source, id) FILTER (name IS NOT NULL) AS name, ANY_VALUE(email) AS email,
       FIRST(city ORDER BY source, id) FILTER (city IS NOT NULL) AS city,
       FIRST(signup_date ORDER BY source, id) FILTER (signup_date IS NOT NULL) AS signup_date,
       MAX(marketing_segment) AS marketing_segment
FROM r GROUP BY COALESCE(email, source || ' ' || id)
"""
