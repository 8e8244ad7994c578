"""Runs over growing logs, on made-up events: each counts once, and the last click and answer stay the newest."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linkfunnel.operators import changes, ledger
from linkfunnel.plans import log_runs
from linkfunnel.sources.tables import table
from tests.conftest import data_root
from tests.helpers import rows_of

CLICK = "event_id long, ts timestamp_ntz, received_at timestamp_ntz, url string, ip string"
POST = "event_id long, ts timestamp_ntz, code string, " + ", ".join(f"answer{k} string" for k in range(1, 6))
JAN, FEB, MAR = (dt.datetime(2024, m, 3, 9) for m in (1, 2, 3))


@pytest.fixture()
def campaign(spark, scratch):
    """Three sent customers with links f1/v1 to f3/v3, nothing clicked yet; and a writer of logs."""
    fact = table(spark, os.path.join(data_root(), "odd"), "campaign_fact").orderBy("id").limit(3).toPandas()
    fact["id"] = [1, 2, 3]
    fact["feedback_code"], fact["video_code"] = ["f1", "f2", "f3"], ["v1", "v2", "v3"]
    fact["feedback_count"] = fact["video_count"] = 0
    schema = table(spark, os.path.join(data_root(), "odd"), "campaign_fact").schema
    fact = spark.createDataFrame(fact.astype(object).where(fact.notna(), None).values.tolist(), schema)
    ranges = table(spark, os.path.join(data_root(), "odd"), "ip_ranges")
    clicks = lambda rows: spark.createDataFrame(
        [(i, ts, got, f"https://s.example.net/{code}", None) for i, ts, got, code in rows], CLICK)
    posts = lambda rows: spark.createDataFrame([(i, ts, code, *[a] * 5) for i, ts, code, a in rows], POST)
    return fact, ranges, clicks, posts


def test_events_count_once_and_older_ones_change_no_last_touch(spark, scratch, campaign):
    fact, ranges, clicks, posts = campaign
    empty = ledger.empty_ledger(spark)
    clicked, posted = [(1, FEB, FEB, "f1"), (1, FEB, FEB, "f1"), (2, FEB, FEB, "none")], [(1, FEB, " f1 ", "new")]
    first = log_runs.apply_logs(log_runs.CampaignState(fact, empty, empty), clicks(clicked), posts(posted), ranges,
                                f"{scratch}/1", f"{scratch}/1/tables")
    # Later come an older click and an older answer through the other link.
    clicked += [(3, JAN, MAR, "f1"), (4, MAR, MAR, "v2")]
    posted += [(2, JAN, "v1", "old"), (3, MAR, "v3", "third")]
    second = log_runs.apply_logs(first, clicks(clicked), posts(posted), ranges, f"{scratch}/2", f"{scratch}/2/tables")
    rows = {r.id: r for r in second.fact.collect()}
    assert [(rows[k].feedback_count, rows[k].video_count) for k in (1, 2, 3)] == [(2, 0), (0, 1), (0, 0)]
    assert rows[1].f_click_date == "2024-02-03" and rows[2].v_click_date == "2024-03-03"
    assert (rows[1].feedback_answer1, rows[1].feedback_date, rows[3].feedback_answer5) == ("new", "2024-02-03", "third")
    assert spark.read.parquet(f"{scratch}/1/click_rejects").count() == 1
    assert spark.read.parquet(f"{scratch}/2/click_rejects").count() == 0
    third = log_runs.apply_logs(second, clicks(clicked), posts(posted), ranges, f"{scratch}/3", f"{scratch}/3/tables")
    assert rows_of(third.fact) == rows_of(second.fact)


def test_a_click_finds_its_customer_once_the_row_was_sent(spark, scratch, campaign):
    fact, ranges, clicks, posts = campaign
    empty, log = ledger.empty_ledger(spark), clicks([(1, JAN, JAN, "f3")])
    waiting = log_runs.CampaignState(fact.where("id < 3"), empty, empty)
    first = log_runs.apply_logs(waiting, log, posts([]), ranges, f"{scratch}/1", f"{scratch}/1/tables")
    second = log_runs.apply_logs(first._replace(fact=fact), log, posts([]), ranges, f"{scratch}/2", f"{scratch}/2/tables")
    assert {r.id: r.feedback_count for r in second.fact.collect()} == {1: 0, 2: 0, 3: 1}


def test_monthly_runs_leave_what_one_fold_leaves(spark, scratch, campaign):
    fact, ranges, clicks, posts = campaign
    log = clicks([(1, JAN, JAN, "f1"), (2, JAN, FEB, "f1"), (2, JAN, FEB, "f1"), (3, FEB, FEB, "v1"), (4, FEB, FEB, "x")])
    posted = posts([(1, MAR, "v2", "a"), (2, FEB, "f2", "b")])
    for name, df in (("campaign_fact", fact), ("click_log", log), ("feedback_log", posted), ("ip_ranges", ranges)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    runs = log_runs.campaign_monthly_runs(spark, scratch, f"{scratch}/runs").collect()
    assert [tuple(r)[1:] for r in runs] == [(1, 0, 0, 0, 1), (1, 1, 1, 1, 3), (0, 0, 0, 1, 3)]
    whole = changes.fold_feedback(changes.fold_clicks(fact, changes.click_changes(log, ranges)),
                                  changes.newest_post_per_code(posted))
    assert rows_of(table(spark, f"{scratch}/runs/2024-03/tables", "campaign_fact")) == rows_of(whole)
    again = log_runs.campaign_monthly_runs(spark, scratch, f"{scratch}/runs").collect()
    assert again == runs
