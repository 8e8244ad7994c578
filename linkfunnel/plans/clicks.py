"""Click and feedback jobs: link resolution, click counting, geography, folds into the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import utc_date_text, utc_time_text
from linkfunnel.functions.ip import strip_mapped_prefix
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import changes, geo, links
from linkfunnel.sources.storage import run_dir, write_once
from linkfunnel.sources.tables import broadcast_if_small, table


def link_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every short link code with its kind, target page and fact row."""
    return links.resolve_links(table(spark, folder, "campaign_fact"))


def click_code_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct click event with the link code parsed from its url."""
    events = links.distinct_events(table(spark, folder, "click_log").select("event_id", "url"))
    return links.click_codes(events).select("event_id", "url", "code")


def click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Click events without redeliveries."""
    clicks = table(spark, folder, "click_log")
    return links.distinct_events(clicks).select("event_id", "ts", "received_at", "url", "ip")


def click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clicks per short link and kind."""
    return links.click_counts(table(spark, folder, "click_log"), table(spark, folder, "campaign_fact"))


def unmatched_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click events whose code is no campaign link."""
    return links.unmatched_clicks(table(spark, folder, "click_log"), table(spark, folder, "campaign_fact"))


def hot_links_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` links with the most distinct clicks, ranked."""
    counts = links.click_counts(table(spark, folder, "click_log"), table(spark, folder, "campaign_fact"))
    return links.top_links(counts, k).select("rank", "code", "kind", "clicks")


def last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Per clicked link, its newest click with UTC date, time and place."""
    clicks, fact = table(spark, folder, "click_log"), table(spark, folder, "campaign_fact")
    per_code = links.clicks_per_code(clicks).join(links.link_kinds(fact), "code").select(
        "code",
        "kind",
        F.col("newest.event_id").alias("event_id"),
        utc_date_text("newest.ts").alias("click_date"),
        utc_time_text("newest.ts").alias("click_time"),
        F.col("newest.ip").alias("ip"),
    )
    return geo.locate(per_code, "ip", table(spark, folder, "ip_ranges")).select(
        "code", "kind", "event_id", "click_date", "click_time", "city", "state", "country"
    )


def click_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct click event placed by its IP address."""
    events = links.distinct_events(table(spark, folder, "click_log").select("event_id", "ip"))
    placed = geo.locate(events, "ip", table(spark, folder, "ip_ranges"))
    return placed.select("event_id", strip_mapped_prefix("ip").alias("ip_clean"), "city", "state", "country")


def click_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link clicks per located state and country.

    Clicks are first counted per (link, ip), so the range lookup and the join with the links
    see one row per distinct address of a link rather than every hit.
    """
    clicks, fact = table(spark, folder, "click_log"), table(spark, folder, "campaign_fact")
    per_ip = links.linked_clicks_by(clicks, fact, "ip").select(F.col("_k0").alias("ip"), "clicks")
    placed = geo.locate(per_ip, "ip", table(spark, folder, "ip_ranges"))
    return placed.groupBy("state", "country").agg(F.sum("clicks").cast("long").alias("clicks"))


def click_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link clicks by UTC hour of day and link kind."""
    return links.hourly_profile(table(spark, folder, "click_log"), table(spark, folder, "campaign_fact"))


def daily_clicks_by_kind(spark: SparkSession, folder: str, max_delay_hours: float = 48.0) -> DataFrame:
    """Distinct link clicks per UTC day and kind, clicks received over the allowance left out."""
    return links.daily_clicks(table(spark, folder, "click_log"), table(spark, folder, "campaign_fact"), max_delay_hours)


def late_click_report(spark: SparkSession, folder: str, late_after_hours: float = 48.0) -> DataFrame:
    """Per day: events, late events and the worst arrival delay in hours."""
    return links.late_report(table(spark, folder, "click_log"), late_after_hours)


def response_paths(spark: SparkSession, folder: str) -> DataFrame:
    """In which order customers watch the video, open the feedback form and answer."""
    return links.response_paths(
        table(spark, folder, "campaign_fact"), table(spark, folder, "click_log"), table(spark, folder, "feedback_log"))


def fold_click_log(fact: DataFrame, clicks: DataFrame, ranges: DataFrame, out: str) -> DataFrame:
    """Write the next fact version with the click log folded in to ``out/campaign_fact`` and the
    clicks of unknown links to ``out/click_rejects``; return the new version.

    The links are read from the fact once into ``out/link_owners`` and shared by both outputs.
    """
    owners = write_once(links.link_owners(fact), f"{out}/link_owners")
    folded = changes.fold_clicks(fact, changes.click_changes(clicks, ranges), f"{out}/click_updates", owners)
    write_once(links.unmatched_clicks(clicks, fact, owners), f"{out}/click_rejects")
    return write_once(folded, f"{out}/campaign_fact")


def click_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fact with click counters and newest-click columns updated from the click log."""
    out = out or run_dir(spark, "click_upsert")
    new = fold_click_log(
        table(spark, folder, "campaign_fact"), table(spark, folder, "click_log"), table(spark, folder, "ip_ranges"), out
    )
    return new.select(*changes.CLICK_COLUMNS)


def fold_feedback_log(fact: DataFrame, posts: DataFrame, out: str) -> DataFrame:
    """Write the next fact version with feedback posts applied to ``out/campaign_fact`` and the
    posts of unknown links to ``out/feedback_rejects``; return the new version."""
    owners = write_once(links.link_owners(fact), f"{out}/link_owners")
    folded = changes.fold_feedback(fact, changes.newest_post_per_code(posts), f"{out}/feedback_updates", owners)
    write_once(changes.unmatched_posts(posts, fact), f"{out}/feedback_rejects")
    return write_once(folded, f"{out}/campaign_fact")


def feedback_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fact with the newest feedback post per row applied."""
    out = out or run_dir(spark, "feedback_upsert")
    new = fold_feedback_log(table(spark, folder, "campaign_fact"), table(spark, folder, "feedback_log"), out)
    return new.select("id", *changes.FEEDBACK_TARGETS)


def customer_card(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and dealer behind each short link that received feedback."""
    codes = table(spark, folder, "feedback_log").select(strip_ws("code").alias("code")).distinct()
    fact = table(spark, folder, "campaign_fact")
    # Link rows are cut to the posted codes before the distinct, so only matches are shuffled.
    rows = links.link_rows(fact).join(broadcast_if_small(codes), "code", "left_semi").select("code", "fact_id").distinct()
    matched = codes.join(rows, "code").join(
        fact.select(F.col("id").alias("fact_id"), "cust_name", "mobile", "frame_no", "model_name", "dealer_code"),
        "fact_id",
    )
    dealers = table(spark, folder, "dealer_dim").select("dealer_code", "dealer_name")
    return matched.join(dealers, "dealer_code", "left").select(
        "code", F.col("fact_id").alias("id"), "cust_name", "mobile", "frame_no", "model_name", "dealer_code", "dealer_name"
    )
