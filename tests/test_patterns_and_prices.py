"""Bundles, sequences, waits, reach, prices and the recommender's test, against brute force or DuckDB."""

import datetime as dt
import itertools
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import patterns, prices, reach, revenue, waits
from shoplens.plans import jobs, stages
from shoplens.sources.tables import ShopTables
from tests.conftest import assert_same_rows, duck_for


def test_bundles_equal_all_sets(spark):
    """Made-up baskets from few products, some of them often repeated."""
    rng = random.Random(1)
    baskets = [set(rng.sample(range(9), rng.randint(1, 6))) for _ in range(60)] + [{1, 2, 3, 4, 5, 6, 7}] * 4 + [{20, 21, 22}] * 3
    lines = [(o, p, q) for o, b in enumerate(baskets) for p in b for q in (1, 2)] + [(0, 8, -1), (1, 30, None), (999, 5, 0)]
    got = {tuple(r.products): (r.orders, r.support, r.lift)
           for r in patterns.product_bundles(spark.createDataFrame(lines, "order_id long, product_id long, quantity int")).collect()}
    times = {s: sum(set(s) <= b for b in baskets) for n in range(1, 10) for s in itertools.combinations([*range(9), 20, 21, 22], n)}
    want = {}
    for s, k in times.items():
        if len(s) > 2 and k >= 3 and not any(times.get(tuple(sorted({*s, p}))) == k for p in [*range(9), 20, 21, 22] if p not in s):
            lift = k / len(baskets)
            for p in s:
                lift /= times[(p,)] / len(baskets)
            want[s] = (k, pytest.approx(k / len(baskets)), pytest.approx(lift))
    assert got == want and (20, 21, 22) in got


def test_sequences_equal_all_sequences(spark):
    """Made-up purchases; orders placed at the same time don't follow each other."""
    rng = random.Random(2)
    rows = [(c, c * 100 + o, dt.datetime(2024, 1, rng.randint(1, 8)), p)
            for c in range(40) for o in range(rng.randint(1, 5)) for p in rng.sample(range(5), rng.randint(1, 3))]
    table = spark.createDataFrame([*rows, (None, 1, dt.datetime(2024, 1, 1), 1)],
                                  "customer_id long, order_id long, order_date timestamp_ntz, product_id long")
    got = {tuple(r.products): (r.customers, r.share, r.confidence) for r in patterns.purchase_sequences(table, 15).collect()}
    paths = defaultdict(lambda: defaultdict(set))
    for c, _, day, p in rows:
        paths[c][day].add(p)

    def follows(path, sequence):
        days = iter(sorted(path))
        return all(any(p in path[d] for d in days) for p in sequence)

    counts, level = {(): 40}, [()]
    while level:
        level = [(*s, p) for s in level for p in range(5)]
        counts |= {s: sum(follows(paths[c], s) for c in paths) for s in level}
        level = [s for s in level if counts[s] >= 6]
    assert got == {s: (k, pytest.approx(k / 40), pytest.approx(k / counts[s[:-1]])) for s, k in counts.items() if len(s) > 1 and k >= 6}
    assert any(len(s) > 2 for s in got) and any(a == b for a, b, *_ in got)


def test_reorder_curves_match_duckdb(spark, sf_mid):
    con = duck_for(sf_mid)
    con.register("segments", jobs.rfm_segments(spark, sf_mid).select("customer_id", "segment").toPandas())
    got = jobs.reorder_curves(spark, sf_mid)
    assert_same_rows(got, con.sql(waits.REORDER_CURVES_SQL).df(), ["segment", "day"])


def test_open_waits_count_until_the_reference_date(spark):
    def day(d: int) -> dt.datetime:
        return dt.datetime(2024, 1, d)

    totals = spark.createDataFrame([(1, 1, day(1)), (1, 2, day(1)), (1, 3, day(5)), (2, 4, day(3))],
                                   "customer_id long, order_id long, order_date timestamp_ntz")
    segments = spark.createDataFrame([(1, "a"), (2, "a")], "customer_id long, segment string")
    reference = spark.createDataFrame([(day(6),)], "ref_date timestamp_ntz")
    got = sorted(map(tuple, waits.reorder_curves(totals, segments, reference).collect()))
    assert got == [("a", 0, 4, 1, 0.25), ("a", 4, 1, 1, 1.0)]


def test_reach_is_close_to_exact_counts(spark, sf_mid, tmp_path):
    got = stages.visitor_reach(spark, sf_mid, str(tmp_path))
    con = duck_for(sf_mid)
    months = "SELECT DISTINCT strftime(started_at, '%Y-%m') AS m FROM web_visits WHERE customer_id IS NOT NULL"
    exact = {(c, a, b): n for c, a, b, n in con.sql(f"""
        WITH v AS (SELECT channel, customer_id, strftime(started_at, '%Y-%m') AS m FROM web_visits WHERE customer_id IS NOT NULL),
        w AS (SELECT * FROM v UNION ALL SELECT '__overall__', customer_id, m FROM v), m AS ({months})
        SELECT channel, a.m, b.m, COUNT(DISTINCT customer_id) FROM m a JOIN m b ON a.m <= b.m JOIN w ON w.m BETWEEN a.m AND b.m
        GROUP BY ALL""").fetchall()}
    rows = {(r.channel, r.first_month, r.last_month): r.visitors for r in got.collect()}
    assert set(rows) == set(exact)
    assert {(r.channel, r.first_month, r.last_month): r.exact for r in reach.exact_reach(ShopTables(spark, sf_mid).visits).collect()} == exact
    worst = max(abs(rows[k] - n) / n for k, n in exact.items())
    stated = json.loads(spark.read.text(f"{tmp_path}/summary").first()[0])["error"][0]
    assert worst < 0.05 and stated == {"periods": len(exact), "largest_error": pytest.approx(worst)}
    week = spark.read.parquet(f"{tmp_path}/daily_visitors").filter("day BETWEEN '2023-03-29' AND '2023-04-04'")
    seen = con.sql("SELECT COUNT(DISTINCT customer_id) FROM web_visits WHERE CAST(started_at AS DATE) BETWEEN '2023-03-29' AND '2023-04-04'").fetchall()[0][0]
    assert week.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors"))).first()[0] == pytest.approx(seen, rel=0.05)


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_price_periods_match_duckdb(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    got = stages.price_history(spark, folder, str(tmp_path))
    assert_same_rows(got, duck_for(folder).sql(prices.PRICE_HISTORY_SQL).df(), ["product_id", "valid_from"])
    lines = spark.read.parquet(f"{tmp_path}/lines")
    assert lines.count() == got.agg(F.sum("lines")).first()[0] == lines.select("order_item_id").distinct().count()


def test_price_of_a_day_and_gaps(spark):
    """Made-up lines: a tie goes to the lower price, and days without lines don't end a period."""
    rows = [(1, 1, "5.00"), (1, 1, "4.00"), (1, 3, "4.00"), (1, 9, "6.00"), (1, 9, "6.00"), (1, 9, "4.00"), (1, 10, "4.00"), (2, 1, "1.00")]
    priced = spark.createDataFrame([(p, dt.date(2024, 1, d), Decimal(x)) for p, d, x in rows], "product_id long, day date, unit_price decimal(12,2)")
    got = [(r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, str(r.price), r.lines, r.off_price_lines)
           for r in prices.price_periods(prices.daily_prices(priced)).orderBy("product_id", "valid_from").collect()]
    assert got == [(1, 1, 8, "4.00", 3, 1), (1, 9, 9, "6.00", 3, 1), (1, 10, None, "4.00", 1, 0), (2, 1, None, "1.00", 1, 0)]


def test_bundles_are_searched_by_more_tasks_the_more_baskets_there_are(spark, monkeypatch):
    # Made-up orders: five times the same four products, and many others of three.
    rows = [(o, p, 1) for o in range(5) for p in (1, 2, 3, 4)] + [(o, 10 + (o * k) % 9, 1) for o in range(5, 60) for k in (1, 2, 4)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, quantity int")
    expected = sorted(patterns.product_bundles(lines).collect())
    searches, miner = [], patterns.FPGrowth
    monkeypatch.setattr(patterns, "FPGrowth", lambda **options: searches.append(options) or miner(**options))
    monkeypatch.setattr(patterns, "BASKETS_IN_TASK", 2)
    got = sorted(patterns.product_bundles(lines).collect())
    assert [(r.products, r.orders) for r in got] == [(r.products, r.orders) for r in expected] and ([1, 2, 3, 4], 5) in [(r.products, r.orders) for r in got]
    assert searches[0]["numPartitions"] > 20
