"""Stored counts give the same reports as the fact itself."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import event_date_metrics
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import rollup, stored_counts
from linkfunnel.plans.stored_reports import daily_counts_refresh, reach_by_month_span
from linkfunnel.sources.tables import silver_fact, table
from tests.conftest import data_root
from tests.helpers import d, rows_of


def test_refreshed_counts_equal_a_new_count_and_report_any_range(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    found = daily_counts_refresh(spark, folder, f"{scratch}/run")
    dealers, new = table(spark, folder, "dealer_dim"), silver_fact(table(spark, f"{scratch}/run/tables", "campaign_fact"))
    counted = stored_counts.daily_counts(new, dealers)
    keys = ["kind", "name", "metric", "day"]
    assert rows_of(found.where("new_count > 0").select(*keys, "new_count")) == rows_of(counted.select(*keys, "n"))
    assert found.where("old_count < 0 or new_count < 0 or old_count + new_count = 0").count() == 0
    assert found.where("old_count != new_count").count() > 0
    stored = spark.read.parquet(f"{scratch}/run/daily_counts_new")
    for level, first, last in (("region", "2024-12-03", "2024-12-18"), ("zone", "2024-01-01", "2025-12-31")):
        window = DateWindow.required(first, last)
        report = stored_counts.report_from_counts(stored, dealers, level, window)
        assert rows_of(report) == rows_of(rollup.funnel_rollup(new, dealers, level, event_date_metrics(window)))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reach_is_near_the_exact_count_for_every_span(spark, scale):
    folder = os.path.join(data_root(), scale)
    fact, dealers = silver_fact(table(spark, folder, "campaign_fact")), table(spark, folder, "dealer_dim")
    phones = rollup.facts_by_territory(fact, dealers, "region").where("cdate is not null").select(
        "region", F.trunc("cdate", "month").alias("month"), F.nullif(strip_ws("mobile"), F.lit("")).alias("phone")).collect()
    found = reach_by_month_span(spark, folder).collect()
    months = {r.month for r in fact.select(F.trunc("cdate", "month").alias("month")).distinct().collect()} - {None}
    regions = {r.region for r in dealers.collect()} - {None}
    assert len(found) == len(regions) * len(months) * (len(months) + 1) // 2
    for r in found:
        exact = len({p.phone for p in phones if p.region == r.region and r.from_month <= p.month <= r.to_month} - {None})
        assert abs(r.phones - exact) <= 0.05 * exact


def test_a_new_month_is_added_to_the_stored_ones(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    fact, dealers = table(spark, folder, "campaign_fact"), table(spark, folder, "dealer_dim")
    early = fact.where("cdate < '2024-06'")
    first = rows_of(stored_counts.add_months(spark, early, dealers, f"{scratch}/s").select("region", "month", F.hex("phones")))
    later = stored_counts.add_months(spark, fact, dealers, f"{scratch}/s")
    assert rows_of(later.where(F.col("month") < F.lit(d("2024-06-01"))).select("region", "month", F.hex("phones"))) == first
    whole = stored_counts.add_months(spark, fact, dealers, f"{scratch}/whole")
    reach = lambda sketches: rows_of(stored_counts.reach_by_span(sketches, dealers))
    assert reach(later) == reach(whole)
