"""Legacy contact cleaning and catalog reconciliation against plain-Python forms of the same rules."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import catalog as K
from shoplens.operators import cleaning as C
from shoplens.plans import jobs
from tests.conftest import assert_same_rows, duck_for

def lcs_length(a, b):
    """Plain dynamic-programming LCS length, the form the Spark expression is checked against."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = table[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(table[i - 1][j], table[i][j - 1])
    return table[-1][-1]


FIELDS = ["customer_name", "email_addr", "signup_dt", "home_city", "marketing_segment"]


def py_title(s):
    if s is None:
        return None
    out, prev_letter = [], False
    for ch in s:
        is_letter = ch.isalpha()
        out.append((ch.lower() if prev_letter else ch.upper()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def py_date(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%d", "%B %d, %Y", "%m/%d/%Y", "%d-%b-%Y"):
        try:
            if fmt == "%B %d, %Y" and not re.fullmatch(r"[A-Za-z]+ \d{1,2}, \d{4}", s):
                continue
            return dt.datetime.strptime(s, fmt).date()
        except ValueError:
            pass
    return None


def py_clean(pdf):
    rows = []
    for r in pdf.itertuples(index=False):
        cells = {}
        for f in FIELDS:
            v = getattr(r, f)
            v = None if v is None else v.strip()
            cells[f] = None if v in ("", "nan") else v
        if all(cells[f] is None for f in FIELDS):
            continue
        name, email = cells["customer_name"], cells["email_addr"]
        if (name and "test" in name.lower()) or (email and "test" in email.lower()):
            continue
        email = email.lower() if email else None
        email = None if email in ("none", "nan") else email
        city = py_title(cells["home_city"])
        city = None if city in ("Nan", "None") else city
        rows.append((r.row_id, py_title(name), email, py_date(cells["signup_dt"]), city, cells["marketing_segment"]))
    df = pd.DataFrame(rows, columns=["row_id", "name", "email", "signup_date", "city", "marketing_segment"])
    firsts = df[df.email.notna()].sort_values("row_id").drop_duplicates("email")
    return pd.concat([firsts, df[df.email.isna()]]).sort_values("row_id").reset_index(drop=True)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_cleaning_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = duck_for(folder).sql("SELECT * FROM legacy_contacts").df()
    raw = raw.astype(object).where(raw.notna(), None)
    expected = py_clean(raw)
    got = jobs.legacy_contact_cleaning(spark, folder)
    assert_same_rows(got, expected, ["row_id"])


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_near_duplicates_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    cleaned = jobs.legacy_contact_cleaning(spark, folder).toPandas()
    cands = cleaned[cleaned.email.isna() & cleaned.name.notna()].sort_values("row_id")
    recs = list(cands[["row_id", "name"]].itertuples(index=False))
    expected = []
    for i, a in enumerate(recs):
        for b in recs[i + 1:]:
            x, y = a.name.lower(), b.name.lower()
            score = 200.0 * lcs_length(x, y) / (len(x) + len(y))
            if score >= 92:
                expected.append((a.row_id, b.row_id, a.name, b.name, score))
    exp = pd.DataFrame(expected, columns=["row_id_a", "row_id_b", "name_a", "name_b", "score"])
    got = jobs.near_duplicate_names(spark, folder)
    assert_same_rows(got, exp, ["row_id_a", "row_id_b"])


def test_similarity_join_finds_one_edit_names(spark):
    # Made-up names for the test.
    names = ["john smith", "jon smith", "joan smith", "ana maria lopez", "ana maria lopes", "x", "x",
             "a much longer name with many words in it", "a much longer name with many word in it"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = {(r.a, r.b): r.score for r in C.similar_name_pairs(df).collect()}
    assert round(got[("john smith", "jon smith")], 2) == 94.74
    assert ("joan smith", "john smith") not in got
    assert got[("x", "x")] == 100.0
    assert ("ana maria lopes", "ana maria lopez") in got
    assert ("a much longer name with many word in it", "a much longer name with many words in it") in got


def test_keys_meet_every_similar_name_and_few_others(spark):
    import random

    # Made-up names of a few syllables, as many real ones share theirs, each with a changed copy.
    rnd = random.Random(7)
    names = set()
    for _ in range(150):
        name = " ".join("".join(rnd.choice(["kal", "mar", "én", "to", "ris", "wen"]) for _ in range(rnd.randint(2, 5))) for _ in range(2))
        at = rnd.randrange(len(name))
        names |= {name, name[:at] + rnd.choice(["", "x", name[at] * 2]) + name[at + 1:]}
    similar = {(a, b) for a in names for b in names if a <= b and 200 * lcs_length(a, b) >= 92 * (len(a) + len(b))}
    df = spark.createDataFrame([(n,) for n in sorted(names)], "s string")
    assert {(r.a, r.b) for r in C.similar_name_pairs(df).collect()} == similar
    met = C._keyed(df, 92, False, "a").join(C._keyed(df, 92, True, "b"), "k").select(F.least("a", "b"), F.greatest("a", "b")).distinct()
    assert met.count() < 3 * len(similar)


def test_lcs_expression_matches_dynamic_programming(spark):
    import random

    from shoplens.functions.similarity import lcs_length as lcs_expr

    rnd = random.Random(5)
    pairs = [("".join(rnd.choice("abcé") for _ in range(rnd.randint(0, 12))),
              "".join(rnd.choice("abcé") for _ in range(rnd.randint(0, 12)))) for _ in range(300)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.n for r in df.select(lcs_expr("a", "b").alias("n")).collect()]
    assert got == [lcs_length(a, b) for a, b in pairs]


def test_test_accounts_and_dates(spark):
    # Made-up contacts for the test.
    legacy = spark.createDataFrame([
        (1, "Test User", None, "2022-03-04", None, None),
        (2, "Ana Testa", None, "March 04, 2022", None, None),
        (3, "Bo Li", "QA.TEST@example.com", "3/4/2022", None, None),
        (4, "Cy Do", None, "02/30/2022", None, None),
        (5, "  ", "nan", "", "nan", None),
        (6, "Di Wu", None, "Mar 4, 2022", None, None),
        (7, "Ed Po", None, "04-Mar-2022", None, None),
    ], "row_id long, customer_name string, email_addr string, signup_dt string, home_city string, "
       "marketing_segment string")
    tests = {r.row_id: r.matched_on for r in C.test_accounts(legacy).collect()}
    assert tests == {1: "name", 2: "name", 3: "email"}
    cleaned = {r.row_id: r.signup_date for r in C.clean_contacts(legacy).collect()}
    assert cleaned == {4: None, 6: None, 7: dt.date(2022, 3, 4)}
    assert sorted(r.row_id for r in C.unparsed_dates(legacy).collect()) == [4, 6]


def test_funnel_adds_up(spark, sf_mid):
    f = jobs.cleaning_funnel(spark, sf_mid).first()
    assert f.rows_raw == f.blank_rows_dropped + f.test_rows_dropped + f.duplicate_emails_dropped + f.rows_after_cleaning
    assert f.matched + f.unmatched == f.rows_after_cleaning
    assert f.near_duplicate_pairs == jobs.near_duplicate_names(spark, sf_mid).count()


CASES = [
    ("supplier_catalog_cleaning", jobs.supplier_catalog_cleaning, K.SUPPLIER_CATALOG_CLEANING_SQL, ["product_id"]),
    ("catalog_price_comparison", jobs.catalog_price_comparison, K.CATALOG_PRICE_COMPARISON_SQL, ["product_id"]),
    ("supplier_only_skus", jobs.supplier_only_skus, K.SUPPLIER_ONLY_SKUS_SQL, ["product_id"]),
    ("overlapping_skus", jobs.overlapping_skus, K.OVERLAPPING_SKUS_SQL, ["product_id"]),
    ("catalog_reconciliation", jobs.catalog_reconciliation, K.CATALOG_RECONCILIATION_SQL, None),
    ("legacy_contact_cleaning", jobs.legacy_contact_cleaning, C.LEGACY_CONTACT_CLEANING_SQL, ["row_id"]),
    ("legacy_test_accounts", jobs.legacy_test_accounts, C.LEGACY_TEST_ACCOUNTS_SQL, ["row_id"]),
    ("legacy_unparsed_dates", jobs.legacy_unparsed_dates, C.LEGACY_UNPARSED_DATES_SQL, ["row_id"]),
    ("legacy_customer_match", jobs.legacy_customer_match, C.LEGACY_CUSTOMER_MATCH_SQL, ["row_id"]),
    ("near_duplicate_names", jobs.near_duplicate_names, C.NEAR_DUPLICATE_NAMES_SQL, ["row_id_a", "row_id_b"]),
    ("cleaning_funnel", jobs.cleaning_funnel, C.CLEANING_FUNNEL_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_catalog_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(sql).df()
    assert_same_rows(job(spark, folder), expected, key)


def test_price_mismatch_needs_two_cents(spark):
    cat = spark.createDataFrame([(1, "a", "d", 10.01, 5.0, 1), (2, "b", "d", 10.02, 5.0, 1)],
                                "SKU long, item_name string, dept string, list_price_usd double, "
                                "supplier_cost double, in_stock_units int")
    prods = spark.createDataFrame([(1, __import__("decimal").Decimal("10.00")), (2, __import__("decimal").Decimal("10.00"))],
                                  "product_id long, unit_price decimal(12,2)")
    got = {r.product_id: r.mismatch for r in K.price_comparison(K.clean_catalog(cat), prods).collect()}
    assert got == {1: False, 2: True}


def test_nan_email_text_is_missing_and_never_deduplicates(spark):
    # Made-up contacts: the exports write a missing address as "nan" in any case.
    rows = [(1, "ada byron", " NaN ", "2024-01-02", "york", "VIP"),
            (2, "alan turing", "NAN", "2024-01-03", "london", "VIP"),
            (3, "grace hopper", "None", None, None, None)]
    legacy = spark.createDataFrame(rows, "row_id long, customer_name string, email_addr string, signup_dt string, "
                                         "home_city string, marketing_segment string")
    got = {r.row_id: r.email for r in C.clean_contacts(legacy).collect()}
    assert got == {1: None, 2: None, 3: None}
