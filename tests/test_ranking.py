"""Distributed ranks, percentiles and histograms against plain NumPy and pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shoplens.operators.ranking import equal_width_histogram, exact_percentiles, global_rank


def test_global_rank_matches_sorted_positions_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, 3000).tolist()
    values[:1000] = [7] * 1000  # one value holds a third of the rows
    pdf = pd.DataFrame({"id": range(3000), "v": values})
    df = spark.createDataFrame(pdf).repartition(5)
    ranked = global_rank(df, [F.col("v"), F.col("id")], partitions=6)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    got = ranked.toPandas().sort_values("id")
    expected = pdf.sort_values(["v", "id"]).assign(rank=range(1, 3001)).sort_values("id")
    assert got["rank"].tolist() == expected["rank"].tolist()


def test_global_rank_within_groups(spark):
    pdf = pd.DataFrame({"g": ["a"] * 40 + ["b"] * 7 + [None] * 3, "v": list(range(50))[::-1], "id": range(50)})
    got = global_rank(spark.createDataFrame(pdf), [F.col("v"), F.col("id")], by=["g"], partitions=4).toPandas()
    assert len(got) == 50  # the NULL group stays
    for g, part in got.groupby("g", dropna=False):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        assert part.sort_values("v")["rank"].tolist() == list(range(1, len(part) + 1))


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(100, 30, 997)
    pdf = pd.DataFrame({"g": np.where(np.arange(997) % 3 == 0, "x", "y"), "v": vals})
    pdf.loc[5, "v"] = None
    # pandas holds the missing value as NaN; make it a SQL NULL as in a table.
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    got = exact_percentiles(df, "v", [0.25, 0.5, 0.9, 0.99], by=["g"]).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        clean = part["v"].dropna().to_numpy()
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert abs(got.loc[g, name] - np.quantile(clean, p)) < 1e-9
    whole = exact_percentiles(df, "v", [0.25, 0.75], names=["q1", "q3"]).first()
    clean = pdf["v"].dropna().to_numpy()
    assert abs(whole.q1 - np.quantile(clean, 0.25)) < 1e-9 and abs(whole.q3 - np.quantile(clean, 0.75)) < 1e-9


def test_small_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 30, 40, 50, 60, 70, 150]], "v double")
    r = exact_percentiles(df, "v", [0.25, 0.75], names=["q1", "q3"]).first()
    assert (r.q1, r.q3) == (27.5, 62.5)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.exponential(40, 2000), 2)
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    got = equal_width_histogram(df, "v", 25).toPandas().sort_values("bin")
    counts, edges = np.histogram(vals, bins=25)
    assert got["n"].tolist() == counts.tolist()
    assert np.allclose(got["lower"], edges[:-1]) and np.allclose(got["upper"], edges[1:])


def test_histogram_of_one_value_has_one_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    rows = equal_width_histogram(df, "v", 40).collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in rows] == [(1, 5.0, 5.0, 2)]


def test_several_rankings_share_one_sample_and_stay_exact(spark):
    from shoplens.operators.ranking import global_ranks

    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"id": range(2000), "a": rng.integers(0, 5, 2000), "b": rng.normal(0, 1, 2000)})
    df = spark.createDataFrame(pdf)
    got = global_ranks(df, {"ra": [F.col("a"), F.col("id")], "rb": [-F.col("b"), F.col("id")]},
                       partitions=7).toPandas().sort_values("id")
    ea = pdf.sort_values(["a", "id"]).assign(r=range(1, 2001)).sort_values("id")["r"].tolist()
    eb = pdf.assign(nb=-pdf.b).sort_values(["nb", "id"]).assign(r=range(1, 2001)).sort_values("id")["r"].tolist()
    assert got["ra"].tolist() == ea and got["rb"].tolist() == eb


def test_exact_percentiles_with_heavy_ties_and_tiny_groups(spark):
    rng = np.random.default_rng(21)
    vals = np.concatenate([np.full(3000, 5.0), rng.normal(5, 2, 2000), [1.0]])
    groups = np.array(["a"] * 4000 + ["b"] * 1000 + ["c"])
    pdf = pd.DataFrame({"g": groups, "v": vals})
    got = exact_percentiles(spark.createDataFrame(pdf), "v", [0.1, 0.5, 0.99], by=["g"])
    got = got.toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        for p, name in [(0.1, "p10"), (0.5, "p50"), (0.99, "p99")]:
            assert abs(got.loc[g, name] - np.quantile(part.v, p)) < 1e-9, (g, p)
    one = exact_percentiles(spark.createDataFrame(pdf), "v", [0.99], names=["cap"]).first()
    assert abs(one.cap - np.quantile(vals, 0.99)) < 1e-9
