"""Web sessions per month and channel: DuckDB form on the stored tables and a hand-built case."""

import datetime as dt

import pytest

from shoplens.operators import traffic as W
from shoplens.plans import jobs
from tests.conftest import assert_same_rows, duck_for

SCHEMA = "session_id long, customer_id long, started_at timestamp_ntz, duration_s int, page_views int, channel string"


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duck_for(folder).sql(W.WEB_VISIT_SESSIONS_SQL).df()
    assert_same_rows(jobs.web_visit_sessions(spark, folder), expected, ["month", "channel"])


def test_copies_count_once_and_nulls_keep_their_group(spark):
    t = dt.datetime
    rows = [
        # Session 1 delivered twice: counted once.
        (1, 10, t(2024, 1, 3, 9), 60, 1, "direct"),
        (1, 10, t(2024, 1, 3, 9), 60, 1, "direct"),
        (2, None, t(2024, 1, 5, 23, 59), None, 0, "direct"),
        *[(100 + i, None, t(2024, 1, 6), 30, 0, "direct") for i in range(6)],
        # A late row of January arriving among February rows still belongs to January.
        (3, 11, t(2024, 2, 1, 0, 0), None, 4, None),
        (4, None, t(2024, 1, 31, 23, 59, 59), 15, 2, None),
    ]
    got = {(r.month, r.channel): r for r in W.visit_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {("2024-01", "direct"), ("2024-02", None), ("2024-01", None)}
    d = got[("2024-01", "direct")]
    assert (d.sessions, d.known_customer_sessions, d.page_views) == (8, 1, 1)
    # 1 page view over 8 sessions is 0.125: a tie, rounded to the even 0.12.
    assert d.avg_page_views == 0.12
    assert d.avg_duration_s == round((60 + 6 * 30) / 7, 2)
    feb = got[("2024-02", None)]
    assert (feb.sessions, feb.known_customer_sessions, feb.avg_duration_s) == (1, 1, None)
    assert got[("2024-01", None)].avg_duration_s == 15.0


def test_empty_log_gives_no_rows(spark):
    assert W.visit_sessions(spark.createDataFrame([], SCHEMA)).count() == 0
