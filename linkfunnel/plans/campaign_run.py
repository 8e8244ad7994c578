"""The whole campaign in one run: customer files, links, sends, clicks, feedback and the region report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import event_date_metrics
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import changes, ingest, links, mint, rollup, send
from linkfunnel.plans import log_runs
from linkfunnel.plans.campaign_jobs import EXAMPLE_CAMPAIGN, LANDING_PATH, RUN_DATE, ingest_files
from linkfunnel.plans.reports import RANGE_FROM, RANGE_TO
from linkfunnel.sources.customer_csv import read_customer_files
from linkfunnel.sources.storage import write_once
from linkfunnel.sources.tables import silver_fact, table


def logged_codes(replies: DataFrame, clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """Codes that any reply, click or post names. A new link must take none of them, or it would start with
    events that were not meant for it."""
    clicked = links.click_codes(clicks).select("code").distinct()
    return clicked.unionByName(replies.select(F.col("feedback_code").alias("code"))).unionByName(
        posts.select(strip_ws("code").alias("code"))).where(F.col("code").isNotNull())


def campaign_full_run(
    spark: SparkSession, folder: str, customer_files: str, out: str, state: str | None = None,
    campaign: ingest.Campaign = EXAMPLE_CAMPAIGN, run_date: str = RUN_DATE, load_ts: dt.datetime | None = None,
    landing_path: str = LANDING_PATH, date_from: str = RANGE_FROM, date_to: str = RANGE_TO,
) -> DataFrame:
    """Bring the campaign up to date and report it per dealer region.

    Reads the customer CSV files in the folder ``customer_files``, the logs and dimensions in ``folder``, and the
    tables that the last run left in ``state`` (``folder`` for the first run). Leaves file_manifest,
    campaign_staging, campaign_outbox and campaign_fact as whole tables in ``out/tables``, the ``state`` of the next
    run, with the ledgers applied_clicks and applied_posts, so that each click and post counts once over all runs; rejected rows of every step lie beside it. ``out`` is the folder of one run: repeated after a stop, it
    keeps the steps that are finished and does the rest, so no row doubles or is lost.

    Returns funnel counts per region, each metric on its own event date in [from, to], and ``waiting``, the
    region's customers whose message has no reply yet.
    """
    state, tables = (state or folder).rstrip("/"), f"{out.rstrip('/')}/tables"
    now = lambda name: table(spark, state, name)
    leave = lambda name, df: write_once(df, f"{tables}/{name}.parquet")
    replies, clicks, posts = (table(spark, folder, t) for t in ("send_response", "click_log", "feedback_log"))
    manifest, staging, outbox, fact = map(now, ("file_manifest", "campaign_staging", "campaign_outbox", "campaign_fact"))

    staged = ingest_files(read_customer_files(spark, customer_files), manifest, f"{out}/intake", campaign,
                          ingest.next_id(staging, outbox, fact), load_ts, landing_path)
    leave("file_manifest", manifest.unionByName(spark.read.parquet(f"{out}/intake/file_manifest")))
    staging = staging.unionByName(staged.drop("line_no"))

    minted = write_once(mint.mint(staging, outbox, fact, run_date, logged=logged_codes(replies, clicks, posts)),
                        f"{out}/minted")
    leave("campaign_staging", changes.remove_by_id(staging, minted))
    outbox = outbox.unionByName(minted)

    sent = write_once(send.send_results(outbox, replies), f"{out}/sent")
    write_once(send.unmatched_replies(replies, outbox), f"{out}/send_rejects")
    outbox = leave("campaign_outbox", changes.remove_by_id(outbox, sent))
    fact = fact.unionByName(send.as_fact_rows(sent, fact.columns))

    held = log_runs.CampaignState(fact, *(log_runs.ledger_table(spark, state, t) for t in ("applied_clicks", "applied_posts")))
    fact = log_runs.apply_logs(held, clicks, posts, table(spark, folder, "ip_ranges"), out, tables).fact

    dealers = table(spark, folder, "dealer_dim")
    report = rollup.funnel_rollup(silver_fact(fact), dealers, "region",
                                  event_date_metrics(DateWindow.required(date_from, date_to)))
    waiting = rollup.facts_by_territory(outbox.select("dealer_code"), dealers, "region").groupBy("region").agg(
        F.count(F.lit(1)).alias("waiting"))
    return report.join(waiting, "region", "left").withColumn("waiting", F.coalesce("waiting", F.lit(0)))
