"""The daily sales feed: any split into loads, any order of arrival and stops in between give the batch result."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, stages
from shoplens.sources.tables import ShopTables
from shoplens.streaming import daily_sales
from tests.conftest import assert_same_rows, duck_for


def test_feed_over_stored_tables(spark, sf_mid, tmp_path):
    got = stages.daily_sales_feed(spark, sf_mid, str(tmp_path))
    assert_same_rows(got, duck_for(sf_mid).sql(daily_sales.DAILY_SALES_SQL).df(), ["day"])
    by_month = {r.month: r.net for r in got.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(F.sum("net_revenue").alias("net")).collect()}
    monthly = {r.month: r.revenue for r in jobs.monthly_revenue(spark, sf_mid).collect()}
    assert by_month == {m: pytest.approx(v, abs=0.001) for m, v in monthly.items()}


def test_loads_in_any_order_with_stops(spark, sf_small, tmp_path, monkeypatch):
    rng = random.Random(4)
    t = ShopTables(spark, sf_small)
    loads = [(name, table.filter(F.pmod(F.xxhash64(table.columns[0]), F.lit(3)) == k))
             for name, table in (("orders", t.orders), ("lines", t.lines)) for k in range(3)]
    rng.shuffle(loads)
    for name in ("orders", "lines"):
        (tmp_path / name).mkdir()
    store, failed = daily_sales._store_batch, []

    def store_and_fail_once(changed, batch, folder):
        store(changed, batch, folder)
        if batch == 2 and not failed:
            failed.append(batch)
            raise RuntimeError("stopped after the batch was stored, before it was noted as done")

    monkeypatch.setattr(daily_sales, "_store_batch", store_and_fail_once)
    for name, load in loads:
        load.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        for _ in range(2 if len(failed) == 0 else 1):
            try:
                got = daily_sales.update_daily_sales(spark, f"{tmp_path}/orders", f"{tmp_path}/lines", f"{tmp_path}/out", 1)
            except Exception as error:
                assert "stopped after the batch" in str(error)
                got = daily_sales.update_daily_sales(spark, f"{tmp_path}/orders", f"{tmp_path}/lines", f"{tmp_path}/out", 1)
    assert failed
    assert_same_rows(got, duck_for(sf_small).sql(daily_sales.DAILY_SALES_SQL).df(), ["day"])
