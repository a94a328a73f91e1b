"""CSV exports: headers with outer spaces, and what is written can be read again."""

from shoplens.sources import exports
from shoplens.sources.sinks import write_table


def test_catalog_headers_may_carry_spaces(spark, tmp_path):
    (tmp_path / "c.csv").write_text("SKU ,item_name,dept,list_price_usd,supplier_cost, in_stock_units\n7,Mug,Home,4.5,2.25,3\n")
    assert [tuple(r) for r in exports.read_catalog_csv(spark, str(tmp_path / "c.csv")).collect()] == [
        (7, "Mug", "Home", 4.5, 2.25, 3)]


def test_csv_sink_writes_a_header_and_all_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b, c")], "id long, name string")
    write_table(df, str(tmp_path / "out"), fmt="csv", order_by=["id"])
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a"), ("2", "b, c")]


def test_a_complete_run_is_followed_by_a_new_one(spark, tmp_path):
    from shoplens.plans import stages

    calls = []
    plan = (("only", lambda session, source, folder: calls.append(folder)),)
    for _ in range(2):
        status = stages.full_analytics_run(spark, str(tmp_path), stages=plan).first().status
        assert status == "done"
    assert len(set(calls)) == 2
