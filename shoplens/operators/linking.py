"""Shop customers behind legacy contacts that no email leads to, by similar name and same city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import SQL_OUTER_SPACE, sql_title_case, strip_ws, title_case
from shoplens.operators.cleaning import (
    LEGACY_STEPS_SQL,
    NEAR_DUPLICATE_THRESHOLD,
    customer_match,
    similar_names_between,
    sql_lcs,
)


def unmatched_contacts(cleaned: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned contacts whose email is missing or belongs to no customer."""
    known = customer_match(cleaned, customers).filter("matched").select("row_id")
    return cleaned.join(known, "row_id", "left_anti")


def link_contacts(contacts: DataFrame, customers: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """The most similarly named customer of the same city for each contact that has one (ties: the lower id).

    Adds the similarity (0 to 100) and the number of customers that reach the
    threshold. Each name is compared once for each city, however many bear it.
    """
    people = customers.groupBy(F.lower(title_case("city")).alias("place"), F.lower(strip_ws("name")).alias("s")).agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("bearers")).dropna(subset=["place", "s"])
    wanted = contacts.select("row_id", F.lower("city").alias("place"), F.lower("name").alias("s")).dropna()
    pairs = similar_names_between(wanted.select("place", "s").distinct(), people.select("place", "s"), threshold)
    scored = pairs.join(people.withColumnRenamed("s", "b"), ["place", "b"])
    best = F.min(F.struct((-F.col("score")).alias("below"), "customer_id")).alias("_best")
    named = scored.groupBy("place", F.col("a").alias("s")).agg(best, F.sum("bearers").alias("candidates"))
    return wanted.join(named, ["place", "s"]).select(
        "row_id", "_best.customer_id", (-F.col("_best.below")).alias("score"), "candidates")


# DuckDB form that scores every contact against every customer of its city, used to test the job.
LEGACY_CONTACT_LINKING_SQL = f"""
WITH {LEGACY_STEPS_SQL},
people AS (
  SELECT customer_id, lower(regexp_replace(name, {SQL_OUTER_SPACE}, '', 'g')) AS s, lower({sql_title_case('city')}) AS place
  FROM shop_customers
),
wanted AS (
  SELECT row_id, lower(name) AS s, lower(city) AS place FROM cleaned
  WHERE name IS NOT NULL AND city IS NOT NULL
    AND (email IS NULL OR email NOT IN (SELECT lower(trim(email)) FROM shop_customers WHERE email IS NOT NULL))
),
scored AS (
  SELECT w.row_id, p.customer_id, length(w.s) + length(p.s) AS total, {sql_lcs('w.s', 'p.s')} AS lcs
  FROM wanted w JOIN people p ON p.place = w.place
),
near AS (SELECT row_id, customer_id, lcs * 200.0::DOUBLE / total AS score FROM scored
         WHERE lcs * 200 >= {NEAR_DUPLICATE_THRESHOLD} * total)
SELECT row_id, first(customer_id ORDER BY score DESC, customer_id) AS customer_id, MAX(score) AS score, COUNT(*) AS candidates
FROM near GROUP BY 1
"""
