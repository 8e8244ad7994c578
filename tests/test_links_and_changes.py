"""Link resolution, click folding, geography, feedback folding and reply parsing on hand rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkfunnel.operators import changes, geo, links

TS = dt.datetime


@pytest.fixture()
def fact(spark):
    cols = ("id long, feedback_code string, video_code string, feedback_url string, video_url string, "
            "feedback_count long, video_count long, f_click_date string, f_click_time string, "
            "feedback_click_city string, feedback_click_state string, feedback_click_country string, "
            "v_click_date string, v_click_time string, video_click_city string, video_click_state string, "
            "video_click_country string, feedback_answer1 string, feedback_answer2 string, feedback_answer3 string, "
            "feedback_answer4 string, feedback_answer5 string, feedback_date string, feedback_time string")
    old = ("old", "old", "Old", "Old", "Old")
    rows = [
        (1, "aaaa", "bbbb", "F/aaaa", "V/bbbb", 5, 0, *old, *old, "a1", "a2", "a3", "a4", "a5", "2024-01-01", "00:00:00"),
        # 'bbbb' is also row 2's feedback code: feedback wins, so row 1's video link gets nothing.
        (2, "bbbb", "cccc", "F/bbbb", "V/cccc", 0, 0, *old, *old, None, None, None, None, None, None, None),
        (3, "dddd", "eeee", "F/dddd", "V/eeee", 1, 2, *old, *old, "x", "x", "x", "x", "x", "", None),
    ]
    return spark.createDataFrame(rows, cols)


@pytest.fixture()
def ranges(spark):
    # IPv4 ranges made up for the test; the second one crosses a /16 boundary.
    rows = [
        (167772160, 167772415, "Alpha", "AS", "IN"),      # 10.0.0.0 - 10.0.0.255
        (167837440, 167903487, "", None, "IN"),           # 10.1.0.0 - 10.2.0.255
    ]
    return spark.createDataFrame(rows, "start_ip long, end_ip long, city string, state string, country string")


@pytest.fixture()
def clicks(spark):
    rows = [
        (1, TS(2024, 5, 1, 10, 0, 0), "https://s.example.net/aaaa", "10.0.0.5"),
        (1, TS(2024, 5, 1, 10, 0, 0), "https://s.example.net/aaaa", "10.0.0.5"),       # redelivery
        (2, TS(2024, 5, 2, 9, 0, 0), "https://s.example.net/aaaa?x=1", "::ffff:10.1.3.4"),
        (3, TS(2024, 5, 2, 9, 0, 0), "https://s.example.net/aaaa#top", "99.9.9.9"),    # same ts, greater id
        (4, TS(2024, 5, 3, 9, 0, 0), "https://s.example.net/bbbb", None),
        (5, TS(2024, 5, 3, 9, 0, 0), "https://s.example.net/AAAA", "10.0.0.1"),
        (6, TS(2024, 5, 3, 9, 0, 0), "https://s.example.net/favicon.ico", "10.0.0.1"),
        (7, TS(2024, 5, 4, 9, 0, 0), "https://s.example.net/cccc/", "10.1.200.1"),
    ]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, url string, ip string")
    return df.withColumn("received_at", F.col("ts"))


def test_resolve_links_feedback_wins(fact):
    out = {r["code"]: (r["kind"], r["fact_id"], r["target_url"]) for r in links.resolve_links(fact).collect()}
    assert out["bbbb"] == ("feedback", 2, "F/bbbb")
    assert out["cccc"] == ("video", 2, "V/cccc")
    assert len(out) == 5


def test_click_counts_and_rejects(clicks, fact):
    counts = {r["code"]: (r["kind"], r["clicks"]) for r in links.click_counts(clicks, fact).collect()}
    assert counts == {"aaaa": ("feedback", 3), "bbbb": ("feedback", 1), "cccc": ("video", 1)}
    rejected = {r["event_id"] for r in links.unmatched_clicks(clicks, fact).collect()}
    assert rejected == {5, 6}


def test_locate(spark, ranges):
    df = spark.createDataFrame([(1, "10.0.0.9"), (2, "::ffff:10.1.255.1"), (3, "10.2.0.1"), (4, None), (5, "fe80::1")],
                               "k int, ip string")
    out = {r["k"]: (r["city"], r["state"], r["country"]) for r in geo.locate(df, "ip", ranges).collect()}
    assert out == {
        1: ("Alpha", "AS", "IN"),
        2: ("Unknown", "Unknown", "IN"),
        3: ("Unknown", "Unknown", "IN"),
        4: ("Unknown", "Unknown", "Unknown"),
        5: ("Unknown", "Unknown", "Unknown"),
    }


def test_fold_clicks(clicks, fact, ranges):
    folded = {r["id"]: r for r in changes.fold_clicks(fact, changes.click_changes(clicks, ranges)).collect()}
    r1 = folded[1]
    # events 1, 2, 3 on 'aaaa'; the newest is event 3 (ts tie broken by event id).
    assert r1["feedback_count"] == 5 + 3
    assert (r1["f_click_date"], r1["f_click_time"], r1["feedback_click_city"]) == ("2024-05-02", "09:00:00", "Unknown")
    assert r1["video_count"] == 0 and r1["v_click_date"] == "old"          # 'bbbb' is a feedback link
    r2 = folded[2]
    assert r2["feedback_count"] == 1 and r2["feedback_click_country"] == "Unknown"
    assert r2["video_count"] == 1 and r2["video_click_country"] == "IN"
    assert folded[3]["feedback_count"] == 1 and folded[3]["f_click_date"] == "old"


def test_fold_feedback_newest_post_wins(spark, fact):
    # Made-up feedback answers.
    posts = spark.createDataFrame(
        [
            (1, TS(2024, 6, 1, 8, 0, 0), " aaaa ", "yes", "no", "5", "ok", "first"),
            (2, TS(2024, 6, 2, 8, 0, 0), "aaaa", "no", None, None, None, None),
            (3, TS(2024, 6, 1, 9, 0, 0), "bbbb", "v", "v", "v", "v", "v"),
            (4, TS(2024, 6, 3, 8, 0, 0), "zzzz", "z", "z", "z", "z", "z"),
        ],
        "event_id long, ts timestamp_ntz, code string, answer1 string, answer2 string, answer3 string, "
        "answer4 string, answer5 string",
    )
    out = {r["id"]: r for r in changes.fold_feedback(fact, changes.newest_post_per_code(posts)).collect()}
    assert (out[1]["feedback_answer1"], out[1]["feedback_answer2"], out[1]["feedback_answer5"]) == ("no", None, None)
    assert (out[1]["feedback_date"], out[1]["feedback_time"]) == ("2024-06-02", "08:00:00")
    # row 1 reaches 'bbbb' too through its video code, but its own newer post through 'aaaa' wins
    assert out[2]["feedback_answer1"] == "v"
    assert out[3]["feedback_answer1"] == "x" and out[3]["feedback_date"] == ""
    assert [r["event_id"] for r in changes.unmatched_posts(posts, fact).collect()] == [4]


def test_keyed_deletes(spark):
    carts = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, None)], "customer_id long, product_id long")
    gone = spark.createDataFrame([(10,), (10,), (None,)], "product_id long")
    left = sorted((tuple(r) for r in changes.remove_keys(carts, gone, ["product_id"]).collect()), key=repr)
    assert left == [(1, 11), (3, None)]
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, f string")
    moved = spark.createDataFrame([(2,), (2,)], "id long")
    assert sorted(r["id"] for r in changes.remove_by_id(rows, moved).collect()) == [1, 3]
