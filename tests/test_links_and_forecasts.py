"""Contacts linked by name and city, the repurchase forecast and the product scorecard."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, linking, repurchase, scorecard
from shoplens.plans import jobs, stages
from shoplens.sources.tables import ShopTables
from tests.conftest import assert_same_rows, duck_for
from tests.test_cleaning import lcs_length


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_links_match_all_pairs_and_no_contact_is_lost(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    links = stages.legacy_contact_linking(spark, folder, str(tmp_path))
    assert_same_rows(links, duck_for(folder).sql(linking.LEGACY_CONTACT_LINKING_SQL).df(), ["row_id"])
    t = ShopTables(spark, folder)
    unmatched = cleaning.customer_match(cleaning.clean_contacts(t.legacy), t.customers).filter("NOT matched").count()
    assert links.count() + spark.read.parquet(f"{tmp_path}/unlinked").count() == unmatched


def test_best_link_and_its_ties(spark):
    # Made-up people: the accent costs one letter, and names of other cities don't count.
    customers = spark.createDataFrame(
        [(5, " Marianne Lindqvist", "oslo"), (4, "MARIANNE LINDQVIST", "Oslo"), (1, "Marianne Lindqvíst", "Oslo"),
         (2, "Marianne Lindqvist", "Bergen"), (3, "", "Oslo"), (6, "Marianne Lindqvist", None)], "customer_id long, name string, city string")
    contacts = spark.createDataFrame([(1, "Marianne Lindqvist", "Oslo"), (2, "Mariann Lindqvist", "OSLO"), (3, "Bo", "Oslo"),
                                      (4, None, "Oslo"), (5, "Marianne Lindqvist", None)], "row_id long, name string, city string")
    got = {r.row_id: (r.customer_id, round(r.score, 6), r.candidates) for r in linking.link_contacts(contacts, customers).collect()}
    assert got == {1: (4, 100.0, 3), 2: (4, round(3400 / 35, 6), 2)}


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_scorecard_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.product_scorecard(spark, folder), duck_for(folder).sql(scorecard.PRODUCT_SCORECARD_SQL).df(), ["product_id"])


def test_forecast_beats_the_overall_share(spark, sf_mid, tmp_path):
    tested = stages.repurchase_forecast(spark, sf_mid, str(tmp_path))
    name = next(f for f in os.listdir(tmp_path / "summary") if f.endswith(".json"))
    error = json.loads((tmp_path / "summary" / name).read_text())["error"][0]
    rows = tested.collect()
    share = sum(r.bought for r in rows) / len(rows)
    assert len(rows) >= 1000 and error["error_of_share"] == pytest.approx(share * (1 - share))
    assert error["error"] == pytest.approx(sum((r.probability - r.bought) ** 2 for r in rows) / len(rows))
    assert error["error"] <= 0.9 * share * (1 - share)
    buyers = jobs.order_totals(spark, sf_mid).select("customer_id").distinct()
    coming = spark.read.parquet(f"{tmp_path}/forecast")
    assert coming.count() == buyers.count() == coming.filter("probability BETWEEN 0 AND 1").count()


def test_nothing_after_the_cutoff_changes_a_chance(spark, sf_mid):
    totals = jobs.order_totals(spark, sf_mid).select("customer_id", "order_date")
    latest = totals.agg(F.max("order_date")).first()[0]
    cutoff = latest - dt.timedelta(days=90)
    # Of the later orders only one stays, which keeps the cutoff where it is.
    early = totals.filter(F.col("order_date") <= F.lit(cutoff)).union(totals.filter(F.col("order_date") == F.lit(latest)).limit(1))
    whole, cut = ({r.customer_id: r for r in repurchase.forecast_and_test(t)[1].collect()} for t in (totals, early))
    assert {c: r.probability for c, r in whole.items()} == {c: r.probability for c, r in cut.items()}
    bought = {r.customer_id for r in totals.filter(F.col("order_date") > F.lit(cutoff)).collect()}
    assert {c for c, r in whole.items() if r.bought} == bought & set(whole)


def test_names_dealt_over_many_tasks_meet_all_partners(spark, monkeypatch):
    # Made-up names: every contact lacks a letter of a customer's name or holds one more, in one of two places.
    monkeypatch.setattr(cleaning, "NAMES_IN_CELL", 20)
    people = [f"{a}{b} {b}{a}son" for a in ("mar", "lind", "jo", "kath") for b in ("en", "ris", "ola", "wen", "to")]
    right = [(place, s) for place in ("oslo", "bergen") for s in people]
    left = [(place, s) for place in ("oslo", "paris") for p in people for s in (p[:-1], p + "n")]
    names = [spark.createDataFrame(rows, "place string, s string") for rows in (left, right)]
    got = {(r.place, r.a, r.b) for r in cleaning.similar_names_between(*names).collect()}
    assert got == {(p, a, b) for p, a in left for q, b in right if p == q and 200 * lcs_length(a, b) >= 92 * (len(a) + len(b))}
    assert len(got) > 30
