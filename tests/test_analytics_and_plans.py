"""Approximate analytics against exact brute force, ad-hoc SQL guard, and physical plan shape."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.functions.text import strip_ws
from linkfunnel.plans import admin, audits, clicks, reports
from linkfunnel.sources.tables import silver_fact, table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_mobiles_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    est = {r["region"]: r["phones"] for r in audits.approx_distinct_mobiles(spark, folder).collect()}
    dealers, fact = table(spark, folder, "dealer_dim"), table(spark, folder, "campaign_fact")
    pairs = dealers.where("region IS NOT NULL").select("region", "dealer_code").distinct()
    exact = {
        r["region"]: r["n"]
        for r in fact.join(pairs, "dealer_code")
        .select("region", F.nullif(strip_ws("mobile"), F.lit("")).alias("p"))
        .groupBy("region").agg(F.countDistinct("p").alias("n")).collect()
    }
    assert set(est) == {r["region"] for r in pairs.select("region").distinct().collect()}
    for region, n in est.items():
        truth = exact.get(region, 0)
        assert abs(n - truth) <= 0.05 * truth, (region, n, truth)


def test_approx_quantiles_within_rank_tolerance(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r["region"]: r for r in audits.approx_click_delay_quantiles(spark, folder).collect()}
    fact = silver_fact(table(spark, folder, "campaign_fact")).where("cdate IS NOT NULL AND f_click_date IS NOT NULL")
    pairs = table(spark, folder, "dealer_dim").where("region IS NOT NULL").select("region", "dealer_code").distinct()
    delays = fact.join(pairs, "dealer_code").select("region", F.datediff("f_click_date", "cdate").alias("d"))
    by_region = {}
    for r in delays.groupBy("region").agg(F.sort_array(F.collect_list("d")).alias("v")).collect():
        by_region[r["region"]] = r["v"]
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[region][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol, (region, col)


def test_adhoc_sql_is_read_only(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert admin.read_only_sql(spark, folder, "-- regions\nSELECT count(*) AS n FROM dealer_dim;").collect()[0]["n"] > 0
    for text in ("insert; drop", "/*a*/b", "a--b"):
        assert admin.read_only_sql(spark, folder, f"SELECT '{text}' AS s").collect()[0]["s"] == text
    for text in ("SELECT * FROM text.`/etc/hosts`", "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
                 "SELECT `reflect`('java.lang.System', 'getenv', 'HOME')", "SELECT * FROM identifier('text.`/etc/hosts`')"):
        with pytest.raises(ValueError):
            admin.read_only_sql(spark, folder, text)
    for text in ("DROP TABLE dealer_dim", "SELECT 1; DROP TABLE x", "INSERT INTO t SELECT 1", "CREATE VIEW v AS SELECT 1",
                 "WITH t AS (SELECT 1 AS a) INSERT INTO x SELECT * FROM t", "SET spark.sql.ansi.enabled=false"):
        with pytest.raises(ValueError):
            admin.read_only_sql(spark, folder, text)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The executed plan after the run; with adaptive execution only its final section."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_rollup_scans_the_fact_once_and_prunes_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    df = reports.region_rollup_range(spark, folder)
    plan = _final_plan(df)
    assert plan.count("campaign_fact.parquet") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    fact_schema = [line for line in formatted.splitlines() if "ReadSchema" in line and "cdate" in line]
    assert fact_schema and "cust_name" not in fact_schema[0]


def test_dashboards_scan_once(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert _final_plan(reports.admin_dashboard(spark, folder)).count("campaign_fact.parquet") == 1
    assert _final_plan(reports.user_dashboard(spark, folder)).count("campaign_fact.parquet") == 1


def test_click_jobs_have_no_pair_joins(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for fn in (clicks.click_counts, clicks.click_geography, clicks.last_touch, clicks.click_upsert):
        plan = _final_plan(fn(spark, folder))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, fn.__name__


def test_drill_page_is_a_top_k(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = _plan(reports.admin_region_drilldown(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_limit_is_a_session_setting(spark):
    from linkfunnel.sources.tables import BROADCAST_SETTING, broadcast_if_small

    folder = os.path.join(data_root(), "sf0.01")
    dealers = table(spark, folder, "dealer_dim")
    fact = table(spark, folder, "campaign_fact")

    def join_kind():
        plan = fact.join(broadcast_if_small(dealers), "dealer_code")._jdf.queryExecution().optimizedPlan().toString()
        return "strategy=broadcast" in plan

    assert join_kind()
    spark.conf.set(BROADCAST_SETTING, "1")
    try:
        assert not join_kind()
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_window_rollups_share_one_scan(spark):
    folder = os.path.join(data_root(), "sf0.01")
    df = reports.region_rollup_windows(spark, folder)
    assert _final_plan(df).count("campaign_fact.parquet") == 1
    rows = {(r["window"], r["region"]): r for r in df.collect()}
    single = {r["region"]: r for r in reports.region_rollup_15d(spark, folder).collect()}
    for region, r in single.items():
        assert rows[("last_15_days", region)]["video_click_count"] == r["video_click_count"]


def test_totals_beside_rows_need_no_join(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for df in (admin.users_page(spark, folder), reports.drill_with_territory_metrics(spark, folder)):
        plan = _final_plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [
    reports.region_rollup_range, reports.user_zone_drilldown, clicks.last_touch, clicks.click_geo,
    audits.monthly_region_trend, audits.approx_distinct_mobiles, admin.territory_upsert,
])
def test_jobs_stay_in_the_jvm(spark, job):
    folder = os.path.join(data_root(), "sf0.01")
    plan = _final_plan(job(spark, folder))
    assert "EvalPython" not in plan and "InPandas" not in plan
