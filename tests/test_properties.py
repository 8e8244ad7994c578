"""Folds and minting against plain-Python brute force on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkfunnel.operators import changes, mint

CODES = ["aa", "bb", "cc", "dd", "ee"]
BASE = dt.datetime(2024, 5, 1)

click = st.tuples(
    st.integers(1, 30),                                   # event_id (repeats are redeliveries)
    st.integers(0, 5),                                    # minutes after BASE (ties happen)
    st.sampled_from(CODES + ["zz", "AA"]),                # code, some unknown
    st.sampled_from(["10.0.0.1", None, "::ffff:10.0.0.2", "bad"]),
)


def brute_fold(fact_rows, clicks):
    """Plain-Python click fold: distinct events per code, newest by (ts, event_id)."""
    events = {}
    for eid, minute, code, ip in clicks:
        events.setdefault(eid, (eid, minute, code, ip))   # copies share the first delivery
    feedback = {r[1] for r in fact_rows}
    out = {}
    for fid, fb, vd in fact_rows:
        row = {}
        for kind, code in (("feedback", fb), ("video", vd)):
            if kind == "video" and code in feedback:
                hits = []
            else:
                hits = [e for e in events.values() if e[2] == code]
            newest = max(hits, key=lambda e: (e[1], e[0])) if hits else None
            row[kind] = (len(hits), None if newest is None else (BASE + dt.timedelta(minutes=newest[1])).strftime("%H:%M:%S"))
        out[fid] = row
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(click, min_size=1, max_size=25))
def test_fold_clicks_matches_brute_force(spark, clicks):
    # Events with one id are copies of one delivery: keep the first of each id.
    first = {}
    for c in clicks:
        first.setdefault(c[0], c)
    clicks = [first[c[0]] for c in clicks]
    fact_rows = [(1, "aa", "bb"), (2, "bb", "cc"), (3, "dd", "ee")]
    cols = ("id long, feedback_code string, video_code string, feedback_count long, f_click_date string, "
            "f_click_time string, feedback_click_city string, feedback_click_state string, "
            "feedback_click_country string, video_count long, v_click_date string, v_click_time string, "
            "video_click_city string, video_click_state string, video_click_country string, "
            "feedback_url string, video_url string")
    fact = spark.createDataFrame(
        [(i, f, v, 0, None, None, None, None, None, 0, None, None, None, None, None, "u", "u") for i, f, v in fact_rows], cols
    )
    click_df = spark.createDataFrame(
        [(e, BASE + dt.timedelta(minutes=m), BASE, f"https://s.example.net/{c}", ip) for e, m, c, ip in clicks],
        "event_id long, ts timestamp_ntz, received_at timestamp_ntz, url string, ip string",
    )
    ranges = spark.createDataFrame([(167772160, 167772415, "C", "S", "N")],
                                   "start_ip long, end_ip long, city string, state string, country string")
    got = {r["id"]: r for r in changes.fold_clicks(fact, changes.click_changes(click_df, ranges)).collect()}
    want = brute_fold(fact_rows, clicks)
    for fid, row in want.items():
        assert (got[fid]["feedback_count"], got[fid]["f_click_time"]) == row["feedback"]
        assert (got[fid]["video_count"], got[fid]["v_click_time"]) == row["video"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sets(st.integers(0, 10_000), min_size=1, max_size=60), st.sets(st.text("0123456789abcdef", min_size=3, max_size=3), max_size=40))
def test_minted_codes_unique_and_free(spark, ids, used):
    id_df = spark.createDataFrame([(i,) for i in sorted(ids)], "id long")
    taken = spark.createDataFrame([(c,) for c in sorted(used)] or [("zzz",)], "code string")
    rows = mint.assign_codes(id_df, taken, code_chars=3).collect()
    codes = [r["code"] for r in rows]
    assert len(rows) == 2 * len(ids) and len(set(codes)) == len(codes)
    assert not set(codes) & used
    assert {(r["id"], r["kind"]) for r in rows} == {(i, k) for i in ids for k in ("feedback", "video")}
