"""Folding growing click and feedback logs into the fact, run after run, each event once."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import utc
from linkfunnel.functions.text import link_code, strip_ws
from linkfunnel.operators import changes, ledger, links
from linkfunnel.sources import month_versions
from linkfunnel.sources.storage import exists, run_dir, write_once
from linkfunnel.sources.tables import table


class CampaignState(NamedTuple):
    """The fact, and the ledgers of the clicks and posts that were folded into it."""

    fact: DataFrame
    clicks: DataFrame
    posts: DataFrame


def ledger_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A ledger that an earlier run left in ``folder``, or an empty one."""
    known = exists(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return table(spark, folder, name) if known else ledger.empty_ledger(spark)


def apply_logs(state: CampaignState, clicks: DataFrame, posts: DataFrame, ranges: DataFrame, out: str,
               tables: str, owners: DataFrame | None = None) -> CampaignState:
    """Fold the clicks and posts that ``state`` does not hold yet into its fact.

    The logs may be whole or new parts only, in any order and with repeats. Leaves campaign_fact, applied_clicks and
    applied_posts in ``tables``, the state of the next run, and events without a link that are new in
    ``out/click_rejects`` and ``out/feedback_rejects``. ``out`` is the folder of one run: repeated after a stop, it
    keeps what is finished. ``owners`` are the fact's ``links.link_owners`` when already computed.
    """
    if owners is None:
        owners = write_once(links.link_owners(state.fact), f"{out}/link_owners")
    clicked = write_once(ledger.open_events(clicks, link_code("url"), state.clicks), f"{out}/open_clicks")
    posted = write_once(ledger.open_events(posts, strip_ws("code"), state.posts), f"{out}/open_posts")

    per_code = ledger.new_clicks_per_code(clicked, ledger.newest_applied(state.clicks))
    folded = changes.fold_clicks(state.fact, changes.click_changes_from(per_code, ranges), f"{out}/click_updates", owners)
    folded = changes.fold_feedback(folded, changes.newest_post_per_code(posted), f"{out}/feedback_updates", owners,
                                   ledger.newest_applied(state.posts))
    done = [ledger.with_linked(events, owners) for events in (clicked, posted)]
    for events, name in zip(done, ("click_rejects", "feedback_rejects")):
        write_once(events.where("not linked and not known").drop("linked", "known"), f"{out}/{name}")
    return CampaignState(
        write_once(folded, f"{tables}/campaign_fact.parquet"),
        write_once(ledger.next_ledger(state.clicks, done[0]), f"{tables}/applied_clicks.parquet"),
        write_once(ledger.next_ledger(state.posts, done[1]), f"{tables}/applied_posts.parquet"))


def months_of(*times: DataFrame) -> list[dt.date]:
    """First days of the UTC months in one-column tables of times, in order."""
    found = None
    for one in times:
        month = one.select(F.trunc(utc(one.columns[0]).cast("date"), "month").alias("month")).where("month is not null")
        found = month if found is None else found.union(month)
    return [r.month for r in found.distinct().orderBy("month").collect()]


RUNS = ("run_month date, feedback_clicks long, video_clicks long, unmatched_clicks long, answered_rows long, "
        "total_clicks long")


def campaign_monthly_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the fact up to date month by month, and tell what each run added.

    The run of a month gets the clicks received and the posts made from the beginning until its end, and folds in
    what no earlier run did. ``out`` has one folder per month, with a whole fact and its ledgers in ``tables``; a
    stopped job continues with the month where it stopped. One row per run: clicks added to the counters by kind,
    new clicks without a link, fact rows that a new post reached, and all clicks of the fact afterwards.
    """
    out = out or run_dir(spark, "campaign_monthly_runs")
    clicks, posts, ranges = (table(spark, folder, t) for t in ("click_log", "feedback_log", "ip_ranges"))
    state = CampaignState(table(spark, folder, "campaign_fact"), ledger.empty_ledger(spark), ledger.empty_ledger(spark))
    sums = lambda fact: fact.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("feedback_count", "video_count"))).first()
    owners = write_once(links.link_owners(state.fact), f"{out}/link_owners")  # no run changes links
    before, runs = sums(state.fact), []
    for month in months_of(clicks.select("received_at"), posts.select("ts")):
        end = F.lit((month + dt.timedelta(days=32)).replace(day=1)).cast("timestamp_ntz")
        run = f"{out}/{month:%Y-%m}"
        state = apply_logs(state, clicks.where(utc("received_at") < end), posts.where(utc("ts") < end), ranges, run,
                           f"{run}/tables", owners)
        after = sums(state.fact)
        rejects, answered = (spark.read.parquet(f"{run}/{t}").count() for t in ("click_rejects", "feedback_updates"))
        runs.append((month, after[0] - before[0], after[1] - before[1], rejects, answered, after[0] + after[1]))
        before = after
    return spark.createDataFrame(runs, RUNS)


def feedback_monthly_folds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fold each month's feedback posts into a fact kept by send month, and tell which months that rewrote.

    Every run writes a version of the fact to ``out/<month>`` (see ``month_versions``): months that no post of the run
    reaches stay in the files that they have. Posts are folded in order of time, so the newest wins over all runs. One
    row per run and rewritten send month: its rows, and how many ids a post of the run reaches.
    """
    out = (out or run_dir(spark, "feedback_monthly_folds")).rstrip("/")
    posts, version, runs = table(spark, folder, "feedback_log"), f"{out}/start", []
    month_versions.first_version(table(spark, folder, "campaign_fact"), version)
    for month in months_of(posts.select("ts")):
        of_month = posts.where(F.trunc(utc("ts").cast("date"), "month") == F.lit(month))
        run = f"{out}/{month:%Y-%m}"
        newest = write_once(changes.newest_post_per_code(of_month), f"{run}/newest_posts")
        month_versions.next_version(
            spark, version, newest, lambda rows: changes.fold_feedback(rows, newest, f"{run}/updates"), run)
        version = run
        runs += [(month, *line) for line in month_versions.written_months(spark, run).collect()]
    return spark.createDataFrame(runs, "run_month date, send_month date, n_rows long, changed_rows long")
