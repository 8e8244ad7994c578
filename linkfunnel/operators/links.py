"""Short links: the link dimension of the fact, click parsing and per-link click aggregates.

Every fact row carries two links, a feedback code and a video code. A code that is any row's
feedback code is a feedback link (feedback wins), else a video link. Clicks are a large, skewed
stream (one link can take a tenth of all hits), so per-link work is done as partial aggregates
*before* any join: the hot link collapses to one row per task before a shuffle, and the join
with the link dimension then sees one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.functions.dates import hours_between, utc_date, utc_hour
from linkfunnel.functions.text import link_code, strip_ws
from linkfunnel.sources.tables import broadcast_if_small

FEEDBACK, VIDEO = "feedback", "video"


def link_rows(fact: DataFrame) -> DataFrame:
    """(code, kind_rank, target_url, fact_id): both links of every fact row; rank 0 = feedback."""
    fb = fact.select(
        F.col("feedback_code").alias("code"), F.lit(0).alias("kind_rank"),
        F.col("feedback_url").alias("target_url"), F.col("id").alias("fact_id"),
    )
    vd = fact.select(
        F.col("video_code").alias("code"), F.lit(1).alias("kind_rank"),
        F.col("video_url").alias("target_url"), F.col("id").alias("fact_id"),
    )
    return fb.unionByName(vd).where(F.col("code").isNotNull())


def codes_of(rows: DataFrame) -> DataFrame:
    """Every feedback and video code of outbox or fact rows (column ``code``, repeats kept)."""
    return rows.select(F.col("feedback_code").alias("code")).unionByName(
        rows.select(F.col("video_code").alias("code"))
    ).where(F.col("code").isNotNull())


def _kind(rank) -> F.Column:
    return F.when(rank == 0, F.lit(FEEDBACK)).otherwise(F.lit(VIDEO))


def resolve_links(fact: DataFrame) -> DataFrame:
    """One row per code: kind (feedback wins), and target url / fact id of the smallest id of that kind."""
    best = link_rows(fact).groupBy("code").agg(
        F.min(F.struct("kind_rank", "fact_id", "target_url")).alias("w")
    )
    return best.select(
        "code",
        _kind(F.col("w.kind_rank")).alias("kind"),
        F.col("w.target_url").alias("target_url"),
        F.col("w.fact_id").alias("fact_id"),
    )


def link_kinds(fact: DataFrame) -> DataFrame:
    """(code, kind) for every link code, feedback winning."""
    return link_rows(fact).groupBy("code").agg(F.min("kind_rank").alias("r")).select(
        "code", _kind(F.col("r")).alias("kind")
    )


def link_owners(fact: DataFrame) -> DataFrame:
    """(code, fact_id, kind, counts) for both links of every fact row; ``counts`` tells whether clicks on the code count
    for that link, which they don't for a video code that some row has as its feedback code."""
    best = F.min("kind_rank").over(Window.partitionBy("code"))
    return link_rows(fact).select("code", "fact_id", _kind(F.col("kind_rank")).alias("kind"),
                                  (F.col("kind_rank") == best).alias("counts"))


def click_codes(clicks: DataFrame) -> DataFrame:
    """Clicks with their parsed link ``code`` (NULL when the url has none)."""
    return clicks.withColumn("code", link_code("url"))


def distinct_events(clicks: DataFrame) -> DataFrame:
    """One row per event_id; redeliveries are identical rows, so any copy stands for them."""
    return clicks.dropDuplicates(["event_id"])


def clicks_per_code(clicks: DataFrame) -> DataFrame:
    """Per code: distinct clicks and the newest click (ts, then greatest event_id) with its ip.

    ``count(DISTINCT event_id)`` is planned as an aggregate on (code, event_id) first, which
    spreads the hot link over many tasks; ``max`` of a struct aggregates partially per task.
    """
    return click_codes(clicks).where(F.col("code").isNotNull()).groupBy("code").agg(
        F.countDistinct("event_id").alias("clicks"),
        F.max(F.struct("ts", "event_id", "ip")).alias("newest"),
    )


def click_counts(clicks: DataFrame, fact: DataFrame) -> DataFrame:
    """(code, kind, clicks) for every link with at least one click."""
    per_code = click_codes(clicks).where(F.col("code").isNotNull()).groupBy("code").agg(
        F.countDistinct("event_id").alias("clicks")
    )
    return per_code.join(link_kinds(fact), "code").select("code", "kind", "clicks")


def unmatched_clicks(clicks: DataFrame, fact: DataFrame, kinds: DataFrame | None = None) -> DataFrame:
    """Distinct click events whose code is NULL or no link: the rejects of click counting.

    The anti join runs on the distinct clicked codes (the hot link collapses to one row), and
    the events then meet only the unknown codes, so no task receives the hot link's hits.
    """
    events = click_codes(distinct_events(clicks).select("event_id", "url"))
    clicked = events.select("code").distinct()
    known = (kinds if kinds is not None else link_kinds(fact)).select(F.col("code").alias("_link"))
    unknown = clicked.join(known, F.col("code") == F.col("_link"), "left_anti").select(F.col("code").alias("_bad"))
    return events.join(broadcast_if_small(unknown), F.col("code").eqNullSafe(F.col("_bad")), "left_semi").select(
        "event_id", "url", "code"
    )


def linked_clicks_by(clicks: DataFrame, fact: DataFrame, *keys) -> DataFrame:
    """Distinct link clicks counted per ``keys`` (columns of the click row) and link kind.

    Pre-aggregated per (code, keys) before the join with the link dimension, so the join and
    the final aggregate see a handful of rows per link instead of every hit.
    """
    key_cols = [k.alias(f"_k{i}") if not isinstance(k, str) else F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    names = [f"_k{i}" for i in range(len(keys))]
    per_code = (
        click_codes(clicks)
        .where(F.col("code").isNotNull())
        .select("code", "event_id", *key_cols)
        .groupBy("code", *names)
        .agg(F.countDistinct("event_id").alias("clicks"))
    )
    return per_code.join(link_kinds(fact), "code").groupBy(*names, "kind").agg(
        F.sum("clicks").alias("clicks")
    )


def hourly_profile(clicks: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct link clicks by UTC hour of day and kind."""
    out = linked_clicks_by(clicks, fact, utc_hour("ts"))
    return out.select(F.col("_k0").cast("int").alias("hour"), "kind", F.col("clicks").cast("long"))


def daily_clicks(clicks: DataFrame, fact: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Distinct link clicks per UTC day and kind, leaving out clicks received later than allowed."""
    on_time = clicks.where(hours_between("received_at", "ts") <= F.lit(max_delay_hours))
    out = linked_clicks_by(on_time, fact, utc_date("ts"))
    return out.select(F.col("_k0").alias("day"), "kind", F.col("clicks").cast("long"))


def late_report(clicks: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per UTC day of ts: distinct events, how many arrived over the allowance, worst delay."""
    events = distinct_events(clicks.select("event_id", "ts", "received_at")).withColumn(
        "delay", hours_between("received_at", "ts")
    )
    return events.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > F.lit(late_after_hours)).alias("late_events"),
        F.max("delay").alias("max_delay_hours"),
    )


def response_paths(fact: DataFrame, clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """Fact rows by the order in which their customers watched the video, opened the form and answered.

    Clicks and posts are first cut to the earliest time per code, so a hot link is one row before it meets the
    fact. A video code that is also a feedback code has no video clicks.
    """
    clicked = click_codes(clicks).where(F.col("code").isNotNull()).groupBy("code").agg(F.min("ts").alias("clicked"))
    posted = posts.groupBy(strip_ws("code").alias("code")).agg(F.min("ts").alias("posted"))
    firsts = clicked.join(posted, "code", "full_outer")
    forms = fact.select(F.col("feedback_code").alias("code"), F.lit(True).alias("_form")).distinct()
    by_form = firsts.select(F.col("code").alias("feedback_code"), F.col("clicked").alias("form"),
                            F.col("posted").alias("_posted_form"))
    by_video = firsts.join(forms, "code", "left").select(
        F.col("code").alias("video_code"), F.when(F.col("_form").isNull(), F.col("clicked")).alias("video"),
        F.col("posted").alias("_posted_video"))
    rows = fact.select("feedback_code", "video_code").join(by_form, "feedback_code", "left").join(
        by_video, "video_code", "left").withColumn("answer", F.least("_posted_form", "_posted_video"))
    steps = F.array(*(F.struct(F.col(c).alias("at"), F.lit(k).alias("k"), F.lit(c).alias("step"))
                      for k, c in enumerate(("video", "form", "answer"))))
    taken = F.array_sort(F.filter(steps, lambda s: s["at"].isNotNull()))
    path = F.array_join(F.transform(taken, lambda s: s["step"]), ">")
    counts = rows.groupBy(F.when(path == "", F.lit("none")).otherwise(path).alias("path")).agg(
        F.count(F.lit(1)).alias("customers"))
    # A few rows, one per path, so one task may add them up.
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy()))


def top_links(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` links with most clicks (ties by code), ranked 1..k."""
    top = counts.orderBy(F.col("clicks").desc(), F.col("code")).limit(k)
    return ranked(top, [F.col("clicks").desc(), F.col("code")])


def ranked(top: DataFrame, order) -> DataFrame:
    """Rank 1..n over an already limited frame (a handful of rows, so one task is fine)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
