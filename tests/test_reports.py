"""Rollups, dashboards and drill-downs on small hand-made tables with the awkward cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import event_date_metrics, state_metrics
from linkfunnel.operators import dashboard, drilldown, rollup
from linkfunnel.plans import reports
from linkfunnel.sources.tables import silver_fact
from tests.conftest import data_root

DEALERS = [
    # code, region, zone, city
    ("D1", "North", "UP", "a"),
    ("D2", "North", "HP", "b"),
    ("D2", "North", "HP", "b"),      # exact copy of a dealer row
    ("D3", "South", "West", "c"),
    ("D3", "East", "Bihar", "d"),    # one code in two regions
    ("D4", None, None, "e"),         # NULL territory
    ("D5", "West", "UK", "f"),       # dealer without facts
]

FACT_COLS = ["id", "dealer_code", "cdate", "v_c_date", "v_click_date", "f_click_date", "click_date", "feedback_date"]
FACT = [
    (1, "D1", "2024-12-03", "2024-12-03", "2024-12-18", "", "2024-12-03", "2024-12-04"),
    (2, "D1", "2024-12-02", "2024-12-02", None, "2024-12-19", None, "2024-12-05"),
    (3, "D2", " 2024-12-10 ", "0000-00-00", "", "2024-12-10", "2024-12-10", ""),
    (4, "D3", "2024-12-18", None, None, None, "2024-12-18", "2024-12-18"),
    (5, "D4", "2024-12-05", "2024-12-05", "2024-12-05", "2024-12-05", "2024-12-05", "2024-12-05"),
    (6, "D9", "2024-12-05", "2024-12-05", None, None, "2024-12-05", None),    # unknown dealer
    (7, None, "2024-12-05", "2024-12-05", None, None, None, None),
    (8, "d1", "2024-12-05", "2024-12-05", None, None, None, None),          # case differs
]


@pytest.fixture()
def dealers(spark):
    rows = [(c, f"name {c}", r, z, ci) for c, r, z, ci in DEALERS]
    return spark.createDataFrame(rows, "dealer_code string, dealer_name string, region string, zone string, city string")


@pytest.fixture()
def fact(spark):
    schema = "id long, dealer_code string, " + ", ".join(f"{c} string" for c in FACT_COLS[2:])
    df = spark.createDataFrame(FACT, schema).withColumns(
        {"cust_name": F.lit("x"), "mobile": F.lit("9876543210"), "model_name": F.lit("m")}
    )
    return silver_fact(df)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_region_rollup_event_dates(fact, dealers):
    out = as_dict(rollup.funnel_rollup(fact, dealers, "region", event_date_metrics(DateWindow.of("2024-12-03", "2024-12-18"))), "region")
    assert set(out) == {"North", "South", "East", None, "West"}
    north = out["North"]
    assert north["dealer_count"] == 3                      # repeated dealer row counts as a dealer row
    assert north["video_send_count"] == 2                  # ids 1 and 3 (trimmed), id 2 is outside, D2 not doubled
    assert north["total_feedback_sms_sent"] == north["video_send_count"]
    assert north["video_click_count"] == 1                 # range end included
    assert north["total_feedback_click_count"] == 1        # 2024-12-19 is out, '' absent
    assert north["feedback_sms_video_count"] == 1          # id 2 has no click_date
    assert out["South"]["video_send_count"] == 1 and out["East"]["video_send_count"] == 1   # D3 in both
    assert out[None] == {"region": None, "dealer_count": 1, **{m: 0 for m in event_date_metrics(DateWindow.of("2024-12-03", "2024-12-18"))}}
    assert out["West"]["video_send_count"] == 0


def test_user_rollup_names_limit_groups(spark, fact, dealers):
    names = spark.createDataFrame([("North",), ("Nowhere",), ("north",), ("North",)], "name string")
    out = rollup.funnel_rollup(fact, dealers, "region", state_metrics(), territories=names, with_dealer_count=False)
    rows = out.collect()
    assert [r["region"] for r in rows] == ["North"]
    assert rows[0]["video_send_count"] == 2 and rows[0]["total_feedback_sms_sent"] == 2


def test_dashboards(fact, dealers):
    a = dashboard.admin_dashboard(fact, "2024-12-18").collect()[0]
    assert a["today_video_send_count"] == 1 and a["month_video_send_count"] == 8
    assert a["week_start_date"] == "2024/12/16" and a["week_end_date"] == "2024/12/22"
    assert a["month_end_date"] == "2024/12/31" and a["last_15_days_start_date"] == "2024/12/03"
    u = dashboard.user_dashboard(fact, dealers, "2024-12-18").collect()[0]
    # known dealers only: ids 1..5; v_c_date present for 1, 2, 5
    assert u["total_video_send_count"] == 3 and u["total_feedback_sms_sent"] == 4


def test_drill_pages_partition_the_rows(fact, dealers):
    rows = drilldown.drill_rows(fact, dealers, "region", "video_send_count")
    every = sorted(tuple(r) for r in rows.drop("_level").collect())
    pages = []
    for p in range(1, 6):
        pages += [tuple(r) for r in drilldown.drill_page(rows, "region", p, 2).collect()]
    assert sorted(pages) == every
    assert drilldown.drill_page(rows, "region", 50, 2).count() == 0


def test_drill_refuses_unknown_metric(fact, dealers):
    with pytest.raises(ValueError):
        drilldown.drill_rows(fact, dealers, "region", "total_feedback_sms_sent")


def test_sub_total_keeps_dealers_without_rows(spark, fact, dealers):
    names = spark.createDataFrame([("West",), ("North",)], "name string")
    out = drilldown.sub_total_rows(fact, dealers, "region", names).collect()
    west = [r for r in out if r["dealer_region"] == "West"]
    assert len(west) == 1 and west[0]["id"] is None and west[0]["sub_total"] == 0
    north = [r for r in out if r["dealer_region"] == "North"]
    # D1 rows 1, 2 and D2 row 3 twice (two dealer rows)
    assert sorted(r["id"] for r in north) == [1, 2, 3, 3]
    # row 1: 3 points (f_click_date blank), row 2: 2, row 3: 1 per dealer row
    assert {r["sub_total"] for r in north} == {3 + 2 + 1 + 1}


def test_page_totals_zero_rows(fact, dealers):
    rows = drilldown.drill_rows(fact, dealers, "region", "video_send_count", "Nowhere")
    t = drilldown.page_totals(rows, 1, 10).collect()[0]
    assert (t["total_rows"], t["distinct_dealers"], t["total_pages"]) == (0, 0, 0)


def test_window_edges(spark):
    rows = [
        # Made-up send dates around the report date 2024-12-18.
        (1, "D1", "2024-12-03", "2024-12-03", None, None, "2024-12-03", None),   # as_of - 15: in
        (2, "D1", "2024-12-02", "2024-12-02", None, None, "2024-12-02", None),   # as_of - 16: out
        (3, "D1", "2024-12-19", "2024-12-19", None, None, "2024-12-19", None),   # after as_of
        (4, "D1", "2023-12-18", "2023-12-18", None, None, "2023-12-18", None),   # same month, last year
        (5, "D1", "2024-12-22", "2024-12-22", None, None, "2024-12-22", None),   # Sunday of the week
    ]
    schema = "id long, dealer_code string, " + ", ".join(f"{c} string" for c in FACT_COLS[2:])
    fact = silver_fact(spark.createDataFrame(rows, schema))
    dealers = spark.createDataFrame([("D1", "n", "North", "UP", "c")],
                                    "dealer_code string, dealer_name string, region string, zone string, city string")
    a = dashboard.admin_dashboard(fact, "2024-12-18").collect()[0]
    assert a["last_15_days_video_send_count"] == 1        # upper end is as_of
    assert a["week_video_send_count"] == 0               # Monday 16th to as_of only
    assert a["month_video_send_count"] == 4              # whole December 2024
    u = dashboard.user_dashboard(fact, dealers, "2024-12-18").collect()[0]
    assert u["last_15_days_video_send_count"] == 3       # no upper end: 3rd, 19th, 22nd
    assert u["week_video_send_count"] == 2               # 19th and Sunday 22nd
    assert u["month_video_send_count"] == 4


def test_key_set_pages_equal_offset_pages(fact, dealers):
    rows = drilldown.drill_rows(fact, dealers, "region", "video_send_count")
    by_offset = [tuple(r) for p in range(1, 6) for r in drilldown.drill_page(rows, "region", p, 2).collect()]
    keyed = drilldown.keyed_rows(drilldown.drill_rows(fact, dealers, "region", "video_send_count", with_copy=True),
                                 "region")
    pages, after = [], None
    while True:
        page = drilldown.drill_page_after(keyed, after, 2).collect()
        if not page:
            break
        pages += [tuple(r)[:-1] for r in page]
        after = page[-1]["page_key"]
    # The repeated dealer row D2 makes two identical rows; neither is lost at a page boundary.
    assert pages == by_offset and len(pages) == rows.count()


def test_pages_after_a_row_give_every_row_once(spark):
    folder, seen, after = os.path.join(data_root(), "odd"), [], None
    columns = ["dealer_region", "id", "dealer_zone", "dealer_city", "dealer_name"]
    whole = reports.drill_page_after(spark, folder, after=None, limit=100_000).collect()
    step = max(1, len(whole) // 3)
    while rows := reports.drill_page_after(spark, folder, after=after, limit=step).collect():
        seen += rows
        after = tuple(rows[-1][c] for c in columns)
    assert seen == whole and len(seen) == len(set(seen)) > 0


def test_reports_for_a_chosen_user_and_dates(spark, scratch):
    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    save([(c, f"name {c}", r, z, ci) for c, r, z, ci in DEALERS],
         "dealer_code string, dealer_name string, region string, zone string, city string", "dealer_dim")
    save([(*row, "x", "9876543210", "m") for row in FACT],
         "id long, " + ", ".join(f"{c} string" for c in [*FACT_COLS[1:], "cust_name", "mobile", "model_name"]), "campaign_fact")
    save([(1, "u1", "North", "UP"), (2, "u2", "South, East", "West")],
         "change_id long, user_id string, region_name string, location string", "user_territory")
    regions = lambda **user: {r.region for r in reports.user_region_rollup(spark, scratch, **user).collect()}
    assert regions(user_id="u1") == {"North"}
    assert regions() == regions(user_id="u2") == {"South", "East"}
    assert regions(user_id="nobody") == set()
    ids = lambda df: [r.id for r in df.collect()]
    video = {"metric": "video_send_count", "limit": 50}
    assert ids(reports.user_zone_drilldown(spark, scratch, user_id="u1", **video)) == [1, 2]
    day = {"date_from": "2024-12-03", "date_to": "2024-12-03"}
    assert ids(reports.user_zone_drilldown(spark, scratch, user_id="u1", **video, **day)) == [1]
    assert ids(reports.admin_region_drilldown(spark, scratch, **video, **day)) == [1]
    assert reports.drilldown_page_totals(spark, scratch, **video, **day).first().total_rows == 1
    counts = {r.region: r.metric_count for r in reports.region_metric_count(spark, scratch, "video_send_count", **day).collect()}
    assert counts == {"North": 1}
    shown = reports.drill_with_territory_metrics(spark, scratch, region="total", **video, **day).collect()
    assert [(r.id, r.video_send_count) for r in shown] == [(1, 1)]
