"""Reports from stored counts, and the jobs that keep those counts current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.operators import ledger, stored_counts
from linkfunnel.plans.log_runs import CampaignState, apply_logs
from linkfunnel.sources.storage import run_dir, write_once
from linkfunnel.sources.tables import broadcast_if_small, silver_fact, table


def daily_counts_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring stored daily funnel counts up to date with the clicks and posts of the logs.

    Writes the counts of the fact as it is to ``out/daily_counts``, folds the logs into the next fact version in
    ``out/tables``, and writes the counts brought up to date from the changed rows to ``out/daily_counts_new``;
    ``stored_counts.report_from_counts`` makes reports from either. One row per territory, metric and day with both.
    """
    out = out or run_dir(spark, "daily_counts_refresh")
    fact, dealers = table(spark, folder, "campaign_fact"), table(spark, folder, "dealer_dim")
    counts = write_once(stored_counts.daily_counts(silver_fact(fact), dealers), f"{out}/daily_counts")
    nothing = ledger.empty_ledger(spark)
    logs = (table(spark, folder, t) for t in ("click_log", "feedback_log", "ip_ranges"))
    new = apply_logs(CampaignState(fact, nothing, nothing), *logs, out, f"{out}/tables").fact
    updates = (spark.read.parquet(f"{out}/{t}").select("id") for t in ("click_updates", "feedback_updates"))
    changed = broadcast_if_small(next(updates).union(next(updates)).distinct())
    rows = lambda version: silver_fact(version.join(changed, "id", "left_semi"))
    current = write_once(stored_counts.refreshed_counts(counts, rows(fact), rows(new), dealers), f"{out}/daily_counts_new")
    keys = ["kind", "name", "metric", "day"]
    return counts.withColumnRenamed("n", "old_count").join(current.withColumnRenamed("n", "new_count"), keys, "full_outer").select(
        *keys, F.coalesce("old_count", F.lit(0)).alias("old_count"), F.coalesce("new_count", F.lit(0)).alias("new_count"))


def reach_by_month_span(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Estimated distinct customer phones per region for every span of months, from one stored sketch a month.

    The sketches lie in ``out/month_sketches``; a later call with the same ``out`` reads the fact for new months only.
    """
    out = out or run_dir(spark, "reach_by_month_span")
    dealers = table(spark, folder, "dealer_dim")
    sketches = stored_counts.add_months(spark, table(spark, folder, "campaign_fact"), dealers, f"{out}/month_sketches")
    return stored_counts.reach_by_span(sketches, dealers)
