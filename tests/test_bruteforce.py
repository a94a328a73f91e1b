"""Jobs without a SQL form, recomputed in plain pandas and NumPy from the stored tables."""

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest

from shoplens.plans import jobs
from tests.conftest import assert_same_rows, duck_for


def _title(s):
    if s is None:
        return None
    out, prev = [], False
    for ch in s:
        out.append((ch.lower() if prev else ch.upper()) if ch.isalpha() else ch)
        prev = ch.isalpha()
    return "".join(out)


def _round_even(x, k):
    return np.rint(np.asarray(x, dtype=float) * 10**k) / 10**k


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_clean_customer_export(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    cust = con.sql("SELECT * FROM shop_customers").df()
    seg = jobs.rfm_scores(spark, folder).toPandas()[["customer_id", "recency_days", "frequency"]]
    # fetchall keeps DECIMAL sums as exact Decimals (a pandas frame would turn them into floats).
    exact = pd.DataFrame(con.sql("""
        SELECT o.customer_id, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS m
        FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
        WHERE o.status = 'completed' AND l.quantity > 0 AND o.customer_id IS NOT NULL GROUP BY 1""").fetchall(),
                         columns=["customer_id", "m"])
    merged = cust.merge(seg, on="customer_id", how="left").merge(exact, on="customer_id", how="left")
    cents = Decimal("0.01")
    money = [m if isinstance(m, Decimal) else Decimal(0) for m in merged.m.astype(object)]
    monetary = [float(m.quantize(cents, ROUND_HALF_EVEN)) for m in money]
    aov = [float((m / f).quantize(cents, ROUND_HALF_EVEN)) if f > 0 else 0.0 for m, f in zip(money, merged.frequency)]
    exp = pd.DataFrame({
        "customer_id": merged.customer_id,
        "name": [None if v is None else v.strip() for v in merged.name.astype(object).where(merged.name.notna(), None)],
        "email": [None if v is None else v.strip().lower() for v in merged.email.astype(object).where(merged.email.notna(), None)],
        "age": merged.age, "gender": merged.gender,
        "city": [_title(v) for v in merged.city.astype(object).where(merged.city.notna(), None)],
        "country": merged.country, "signup_date": pd.to_datetime(merged.signup_date).dt.date,
        "recency_days": merged.recency_days, "frequency": merged.frequency,
        "monetary": monetary,
        "avg_order_value": aov,
        "has_purchased": (merged.frequency > 0).astype("int32"),
    })
    assert_same_rows(jobs.clean_customer_export(spark, folder), exp, ["customer_id"], rel=1e-9)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_customer_match(spark, request, which):
    folder = request.getfixturevalue(which)
    emails = duck_for(folder).sql("SELECT email FROM shop_customers WHERE email IS NOT NULL").df().email
    counts = emails.str.strip(" ").str.lower().value_counts()
    cleaned = jobs.legacy_contact_cleaning(spark, folder).toPandas()
    n = cleaned.email.map(lambda e: int(counts.get(e, 0)) if e is not None else 0)
    exp = pd.DataFrame({"row_id": cleaned.row_id, "email": cleaned.email, "matched": n > 0, "customers_with_email": n})
    assert_same_rows(jobs.legacy_customer_match(spark, folder), exp, ["row_id"])


def _hist(values, bins):
    values = np.asarray(values, dtype=float)
    lo, hi = values.min(), values.max()
    if lo == hi:
        return [(1, lo, hi, len(values))]
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    return [(i + 1, edges[i], edges[i + 1], int(c)) for i, c in enumerate(counts)]


def test_distribution_histograms(spark, sf_mid):
    got = jobs.distribution_histograms(spark, sf_mid).toPandas()
    clean = jobs.clean_order_export(spark, sf_mid).toPandas()
    ages = duck_for(sf_mid).sql("SELECT age FROM shop_customers WHERE age IS NOT NULL").df().age
    values = clean.line_value.dropna().to_numpy()
    cap = np.quantile(values, 0.99)
    for measure, vals, bins in [("age", ages, 25), ("line_value", np.minimum(values, cap), 40),
                                ("discount", clean.discount.dropna(), 20)]:
        part = got[got.measure == measure].sort_values("bin")
        want = _hist(vals, bins)
        assert part.n.tolist() == [w[3] for w in want], measure
        assert np.allclose(part.lower, [w[1] for w in want]) and np.allclose(part.upper, [w[2] for w in want])


def test_cltv_and_summary_recomputed(spark, sf_mid):
    seg = jobs.rfm_segments(spark, sf_mid).toPandas()
    pl = jobs.purchase_lines(spark, sf_mid).toPandas()
    prods = duck_for(sf_mid).sql("SELECT unit_price::DOUBLE AS p, cost::DOUBLE AS c FROM shop_products "
                                 "WHERE cost IS NOT NULL AND unit_price <> 0").df()
    margin = ((prods.p - prods.c) / prods.p).mean()
    first, last = pl.order_date.min(), pl.order_date.max()
    span = max((last - first).days / 365.25, 0.5)
    buyers = seg[seg.frequency > 0].copy()
    tenure = ((last - pd.to_datetime(buyers.signup_date)).dt.days / 365.25).clip(lower=0.25)
    aov = buyers.monetary / buyers.frequency
    value = _round_even(aov * (buyers.frequency / span) * tenure * margin, 2)
    got = jobs.cltv(spark, sf_mid).toPandas().set_index("customer_id").loc[buyers.customer_id]
    assert np.allclose(got.predicted_cltv.to_numpy(), value, atol=0.0051)
    assert np.allclose(got.tenure_years.to_numpy(), tenure.to_numpy())
    summary = jobs.cltv_summary(spark, sf_mid).toPandas().set_index("segment")
    vals = got.predicted_cltv
    assert summary.loc["__overall__", "p90_cltv"] == pytest.approx(_round_even(np.quantile(vals, 0.9), 2), abs=0.006)
    for name, part in got.groupby("segment"):
        assert summary.loc[name, "buyers"] == len(part)
        assert summary.loc[name, "median_cltv"] == pytest.approx(_round_even(np.median(part.predicted_cltv), 2), abs=0.006)


def test_simulated_histogram_counts_every_scenario(spark, sf_mid):
    got = jobs.simulated_revenue_histogram(spark, sf_mid).toPandas()
    assert len(got) == 50 and got.n.sum() == 10_000
    assert (got.lower.iloc[1:].to_numpy() == got.upper.iloc[:-1].to_numpy()).all()
