"""The customer master and the CSV exchange of contacts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, master
from shoplens.plans import jobs, stages
from shoplens.sources import exports
from shoplens.sources.tables import SCHEMAS, ShopTables
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_master_matches_duckdb_and_keeps_every_record(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.customer_master(spark, folder)
    assert_same_rows(got, duck_for(folder).sql(master.CUSTOMER_MASTER_SQL).df(), ["customer_id", "legacy_row_id"])
    t = ShopTables(spark, folder)
    assert got.agg(F.sum("accounts")).first()[0] == t.customers.count()
    contacts = cleaning.clean_contacts(t.legacy).select(F.col("row_id").alias("legacy_row_id"))
    assert got.select("legacy_row_id").dropna().exceptAll(contacts).isEmpty() and contacts.exceptAll(got.select("legacy_row_id")).isEmpty()


def test_fields_take_the_first_known_value(spark):
    # Made-up people; three accounts and a contact share one address.
    day = dt.date
    customers = spark.createDataFrame(
        [(3, "C", "A@x.com ", None, day(2021, 1, 3)), (1, None, "a@x.com", None, None), (2, "B", "a@X.com", "new york", None),
         (4, "D", " NaN", None, None), (5, "E", None, None, None)],
        "customer_id long, name string, email string, city string, signup_date date")
    contacts = spark.createDataFrame([(9, "Z", "a@x.com", day(2020, 1, 1), "Rome", "vip"), (8, "Y", None, None, None, None)],
                                     "row_id long, name string, email string, signup_date date, city string, marketing_segment string")
    got = {(r.customer_id, r.legacy_row_id): tuple(r)[2:] for r in master.customer_master(customers, contacts).collect()}
    assert got == {(1, 9): (3, "B", "a@x.com", "New York", day(2021, 1, 3), "vip"), (4, None): (1, "D", None, None, None, None),
                   (5, None): (1, "E", None, None, None, None), (None, 8): (0, "Y", None, None, None, None)}


# Made-up texts that CSV files tend to lose or change.
VALUES = [None, "", " ", "nan", "a,b", 'q"q', '"', '""', "\\", '\\"', "a\\", "x\ny", "x\r\ny", "x\ry", "\r", "\n", " lead", "trail ",
          "\t", " x", "é\U0001f600", "#c", '"a",b', " ", '"\n"', ",", "NULL", "\u0000"]


def test_exchange_keeps_every_value(spark, tmp_path, sf_mid):
    rows = [(i, v, VALUES[-i], v, None, v) for i, v in enumerate(VALUES)]
    table = spark.createDataFrame(rows, SCHEMAS["legacy_contacts"]).repartition(3)
    exports.write_contact_csv(table, f"{tmp_path}/a", rows_per_file=4)
    assert len([f for f in os.listdir(f"{tmp_path}/a") if f.endswith(".csv")]) >= 7
    back, malformed = exports.import_contact_csv(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert sorted(map(tuple, back.collect())) == rows and malformed.isEmpty()

    whole = stages.contact_csv_exchange(spark, sf_mid, f"{tmp_path}/c")
    legacy = ShopTables(spark, sf_mid).legacy
    assert whole.exceptAll(legacy).isEmpty() and legacy.exceptAll(whole).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/c/malformed").isEmpty()


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_records_are_set_aside_with_their_position(spark, tmp_path, multi_line):
    """Made-up files with broken records; the second is read in many splits unless values may hold line breaks."""
    header = " row_id ,EMAIL_ADDR,Customer Name,Signup_Dt,Home City,Marketing Segment"
    os.makedirs(f"{tmp_path}/in")
    small = [header, "1,e,n,d,c,s", "2,e,n,d,c", "x,e,n,d,c,s", '3,,"",d,c,s', "9223372036854775808,e,n,d,c,s", "4,e,n,d,c,s,t", ",e,n,d,c,s", "5,e,n,d,c,s"]
    (tmp_path / "in" / "a.csv").write_text("\n".join(small) + "\n")
    large = [header] + [f"{i},e,n,d,c,s" if i % 500 else f"{i},e" for i in range(1000, 6000)]
    (tmp_path / "in" / "b.csv").write_text("\n".join(large) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        good, malformed = exports.import_contact_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", multi_line)
        got = sorted((r.file[-5:], r.position, r.record) for r in malformed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [g[:2] for g in got] == [("a.csv", i) for i in (2, 3, 5, 6, 7)] + [("b.csv", i) for i in range(1, 5001, 500)]
    assert got[0][2] == "2,e,n,d,c" and got[5][2] == "1000,e"
    kept = {r.row_id: r for r in good.collect()}
    assert set(kept) == {1, 3, 5, *(i for i in range(1000, 6000) if i % 500)}
    assert (kept[3].customer_name, kept[3].email_addr, kept[1].email_addr) == ("", None, "e")
    if not multi_line:
        assert spark.read.parquet(f"{tmp_path}/out").select("_block").distinct().count() > 3
