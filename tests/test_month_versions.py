"""A fact in versions by send month: equal to one folded as a whole, and untouched months keep their files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.operators import changes
from linkfunnel.plans import clicks, log_runs
from linkfunnel.sources import month_versions
from linkfunnel.sources.tables import table
from tests.conftest import data_root
from tests.helpers import rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_folds_end_where_one_fold_does(spark, scratch, scale):
    folder = os.path.join(data_root(), scale)
    runs = log_runs.feedback_monthly_folds(spark, folder, scratch)
    last = max(r.run_month for r in runs.collect())
    new = month_versions.read_version(spark, f"{scratch}/{last:%Y-%m}")
    whole = clicks.fold_feedback_log(table(spark, folder, "campaign_fact"), table(spark, folder, "feedback_log"),
                                     f"{scratch}/whole")
    assert rows_of(new.select(*whole.columns)) == rows_of(whole)
    assert rows_of(log_runs.feedback_monthly_folds(spark, folder, scratch)) == rows_of(runs)  # a repeated run


def test_only_reached_months_are_written(spark, scratch):
    fact = table(spark, os.path.join(data_root(), "sf0.001"), "campaign_fact").where("cdate LIKE '2024-%' OR cdate IS NULL")
    month_versions.first_version(fact, f"{scratch}/a")
    rows = month_versions.read_version(spark, f"{scratch}/a")
    undated = rows.where("send_month IS NULL AND feedback_code IS NOT NULL").select("feedback_code").first()
    march = rows.where("send_month = '2024-03-01'").select("feedback_code").first()
    post = spark.createDataFrame([(7, f" {march[0]}", "fine"), (8, undated[0], "good")], "event_id long, code string, answer1 string")
    post = post.select("*", *(F.lit(None).cast("string").alias(f"answer{k}") for k in range(2, 6)),
                       F.lit("2024-12-01 10:00:00").cast("timestamp_ntz").alias("ts"))
    newest = changes.newest_post_per_code(post)
    month_versions.next_version(spark, f"{scratch}/a", newest, lambda part: changes.fold_feedback(part, newest), f"{scratch}/b")
    written = month_versions.written_months(spark, f"{scratch}/b").collect()
    assert {(str(r.send_month), r.changed_rows) for r in written} == {("2024-03-01", 1), ("None", 1)}
    new = month_versions.read_version(spark, f"{scratch}/b")
    assert new.count() == fact.count()
    assert new.where("feedback_answer1 = 'fine' AND feedback_date = '2024-12-01'").count() == 1
    assert rows_of(new.where("send_month = '2024-05-01'")) == rows_of(rows.where("send_month = '2024-05-01'"))
    nothing = newest.limit(0)
    month_versions.next_version(spark, f"{scratch}/b", nothing, lambda part: part, f"{scratch}/c")
    assert month_versions.written_months(spark, f"{scratch}/c").count() == 0
    assert rows_of(month_versions.read_version(spark, f"{scratch}/c")) == rows_of(new)


def test_empty_fact(spark, scratch):
    fact = table(spark, os.path.join(data_root(), "sf0.001"), "campaign_fact").limit(0)
    month_versions.first_version(fact, f"{scratch}/a")
    assert month_versions.read_version(spark, f"{scratch}/a").columns == [*fact.columns, "send_month"]


def test_next_version_writes_rows_as_read(spark, scratch, monkeypatch):
    fact = table(spark, os.path.join(data_root(), "sf0.001"), "campaign_fact")
    month_versions.first_version(fact, f"{scratch}/a")
    plans, write = {}, month_versions.write_once
    monkeypatch.setattr(month_versions, "write_once", lambda df, path, *by: plans.update(
        {path: df._jdf.queryExecution().executedPlan().toString()}) or write(df, path, *by))
    codes = fact.where("feedback_code IS NOT NULL").select(F.col("feedback_code").alias("code"))
    month_versions.next_version(spark, f"{scratch}/a", codes, lambda part: part, f"{scratch}/b")
    assert "Exchange" not in plans[f"{scratch}/b/rows"]
