"""Reports that follow territories: pages of a zone's customers, and who held a region when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow, utc_date
from linkfunnel.functions.metrics import DRILL_METRICS, counts, drill_metric, state_metrics
from linkfunnel.functions.text import split_list
from linkfunnel.operators import rollup, territory
from linkfunnel.operators.numbering import numbered
from linkfunnel.sources.storage import run_dir, write_once
from linkfunnel.sources.tables import broadcast_if_small, silver_fact, table

PAGES_FROM, PAGES_TO = "2024-06-01", "2024-12-18"


def zone_drill_pages(spark: SparkSession, folder: str, date_from: str = PAGES_FROM, date_to: str = PAGES_TO,
                     metric: str = "total_feedback_click_count", limit: int = 10, user_id: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Every zone's customers that meet ``metric`` and were sent to in [from, to], in numbered pages.

    Each row has its zone's page totals and funnel counts. With ``user_id`` only the zones of that user's current
    territory appear. The pages are written to ``out/pages``, where :func:`open_page` finds any of them.
    """
    out = out or run_dir(spark, "zone_drill_pages")
    meets = drill_metric(metric)
    fact = silver_fact(table(spark, folder, "campaign_fact")).where(DateWindow.required(date_from, date_to).contains(F.col("cdate")))
    dealers = table(spark, folder, "dealer_dim").where("zone is not null")
    if user_id is not None:
        zones = territory.user_names(table(spark, folder, "user_territory"), "zone", user_id)
        dealers = dealers.join(zones, F.col("zone") == F.col("name"), "left_semi")
    places = dealers.select("zone", "dealer_code", F.col("region").alias("dealer_region"), F.col("city").alias("dealer_city"))
    rows = fact.where(meets).select("id", "dealer_code").join(broadcast_if_small(places), "dealer_code")
    order = [F.col("id").asc_nulls_first(), F.col("dealer_region").asc_nulls_first(), F.col("dealer_city").asc_nulls_first()]
    rows = numbered(rows, "zone", order, "row_no", f"{out}/ranges")

    totals = rows.groupBy("zone").agg(F.count(F.lit(1)).alias("total_rows"), F.countDistinct("dealer_code").alias("distinct_dealers"))
    funnel = rollup.facts_by_territory(fact, dealers, "zone").groupBy("zone").agg(
        *counts({m: p for m, p in state_metrics().items() if m in DRILL_METRICS}))
    pages = lambda n: F.ceil(F.col(n) / limit).cast("long")
    beside = totals.withColumn("total_pages", pages("total_rows")).join(funnel, "zone")
    found = rows.withColumn("page", pages("row_no")).join(broadcast_if_small(beside), "zone").select(
        "zone", "row_no", "page", "id", "dealer_code", "dealer_region", "dealer_city", "total_rows", "total_pages",
        "distinct_dealers", *DRILL_METRICS)
    return write_once(found.repartitionByRange("zone", "row_no").sortWithinPartitions("zone", "row_no"), f"{out}/pages")


def open_page(pages: DataFrame, zone: str, page: int) -> DataFrame:
    """One page of a zone. Pages lie in order, so the scan skips every file and row group without it."""
    return pages.where((F.col("zone") == zone) & (F.col("page") == page)).orderBy("row_no")


def territory_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sends, clicks and answers credited to the user who held the region on the day of sending.

    One row per grant and known region in it, with the days from which and until which the grant held. Sends are
    counted per region and day and then added up over time; a grant takes the difference of the sums at its two ends,
    so neither sends nor days are repeated per grant.
    """
    dealers, grants = table(spark, folder, "dealer_dim"), table(spark, folder, "user_territory")
    later = Window.partitionBy("user_id").orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    held = grants.withColumn("first_day", utc_date("changed_at")).withColumn("next_day", F.min("first_day").over(later))
    held = held.select("change_id", "user_id", F.explode(F.array_distinct(split_list("region_name"))).alias("region"), "first_day", "next_day")
    held = held.join(broadcast_if_small(dealers.select("region").distinct()), "region", "left_semi")

    sends = rollup.facts_by_territory(silver_fact(table(spark, folder, "campaign_fact")), dealers, "region")
    done = {"sent": F.lit(True), "clicked": F.col("f_click_date").isNotNull(), "answered": F.col("feedback_date").isNotNull()}
    daily = sends.where("cdate is not null").groupBy("region", F.col("cdate").alias("day")).agg(*counts(done))

    # Ends of grants come before the sends of the same day: their sums hold the days before.
    end = F.greatest("first_day", F.coalesce("next_day", F.lit("9999-12-31").cast("date")))
    grant = F.struct("change_id", "user_id", "first_day", "next_day").alias("grant")
    ends = held.select("region", grant, F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(-1).alias("sign")), F.struct(end.alias("day"), F.lit(1).alias("sign")))).alias("e"))
    ends = ends.select("region", "grant", "e.day", "e.sign", *(F.lit(0).cast("long").alias(c) for c in done))
    timeline = ends.unionByName(daily.withColumn("sign", F.lit(2)), allowMissingColumns=True)
    so_far = Window.partitionBy("region").orderBy("day", "sign").rowsBetween(Window.unboundedPreceding, 0)
    sums = timeline.select("region", "grant", "sign", *(F.sum(c).over(so_far).alias(c) for c in done)).where("sign < 2")
    return sums.groupBy("grant", "region").agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in done)).select(
        "grant.change_id", "grant.user_id", "region", "grant.first_day", "grant.next_day", *done)
