"""Territory reports: rollups, dashboards and drill-downs over the campaign tables in a folder.

Each job takes (spark, folder) plus keyword parameters; the defaults are the standing report
configuration (report date 2024-12-18, the fortnight up to it, default page sizes). User reports
take a ``user_id``; without one they serve the user of the newest grant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import event_date_metrics, state_metrics
from linkfunnel.functions.order import REGION_ORDER, order_key
from linkfunnel.operators import dashboard, drilldown, rollup, territory
from linkfunnel.sources.layout import prune_to_sends
from linkfunnel.sources.tables import silver_fact, table

AS_OF = "2024-12-18"
RANGE_FROM = "2024-12-03"
RANGE_TO = "2024-12-18"


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return silver_fact(table(spark, folder, "campaign_fact"))


def _dealers(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dealer_dim")


def _sent_fact(spark: SparkSession, folder: str, date_from: str | None, date_to: str | None) -> DataFrame:
    """Fact rows sent in [from, to], or all of them unless both dates are given."""
    fact, window = _fact(spark, folder), DateWindow.optional(date_from, date_to)
    return fact if window is None else prune_to_sends(fact, window).where(window.contains(F.col("cdate")))


def _user_names(spark: SparkSession, folder: str, level: str, user_id: str | None) -> DataFrame:
    """Names granted to ``user_id``, or to the user of the newest grant in the log without one."""
    return territory.user_names(table(spark, folder, "user_territory"), level, user_id)


def region_rollup_range(spark: SparkSession, folder: str, date_from: str = RANGE_FROM, date_to: str = RANGE_TO) -> DataFrame:
    """Funnel counts per dealer region, each metric on its own event date in [from, to]."""
    preds = event_date_metrics(DateWindow.required(date_from, date_to))
    return rollup.funnel_rollup(_fact(spark, folder), _dealers(spark, folder), "region", preds)


def region_rollup_windows(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Funnel counts per dealer region for the report day, the last 15 days and the calendar
    month of ``as_of``, each metric on its own event date, from a single scan of the fact."""
    windows = {
        "today": event_date_metrics(DateWindow.day(as_of)),
        "last_15_days": event_date_metrics(DateWindow.last_days(as_of, 15)),
        "month": event_date_metrics(DateWindow.month(as_of)),
    }
    return rollup.funnel_rollup_windows(_fact(spark, folder), _dealers(spark, folder), "region", windows)


def region_rollup_15d(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Funnel counts per dealer region over as_of minus 15 days through as_of."""
    preds = event_date_metrics(DateWindow.last_days(as_of, 15))
    return rollup.funnel_rollup(_fact(spark, folder), _dealers(spark, folder), "region", preds)


def zone_rollup_month(spark: SparkSession, folder: str, as_of: str = AS_OF, page: int = 2, limit: int = 5) -> DataFrame:
    """One page of funnel counts per dealer zone for the calendar month of ``as_of``."""
    preds = event_date_metrics(DateWindow.month(as_of))
    out = rollup.funnel_rollup(_fact(spark, folder), _dealers(spark, folder), "zone", preds)
    return rollup.page(out, "zone", page, limit)


def zone_rollup_range_paged(
    spark: SparkSession, folder: str, date_from: str = RANGE_FROM, date_to: str = RANGE_TO, page: int = 1, limit: int = 10
) -> DataFrame:
    """One page of funnel counts per dealer zone for [from, to], metrics on event dates."""
    preds = event_date_metrics(DateWindow.required(date_from, date_to))
    out = rollup.funnel_rollup(_fact(spark, folder), _dealers(spark, folder), "zone", preds)
    return rollup.page(out, "zone", page, limit)


def _user_rollup(
    spark: SparkSession, folder: str, level: str, cohort: DateWindow | None, user_id: str | None
) -> DataFrame:
    fact = _fact(spark, folder)
    if cohort is not None:
        fact = prune_to_sends(fact, cohort).where(cohort.contains(F.col("cdate")))
    return rollup.funnel_rollup(
        fact,
        _dealers(spark, folder),
        level,
        state_metrics(),
        territories=_user_names(spark, folder, level, user_id),
        with_dealer_count=False,
    )


def user_zone_rollup(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """All-time funnel state counts per zone of the current user's zones."""
    return _user_rollup(spark, folder, "zone", None, user_id)


def user_region_rollup(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """All-time funnel state counts per region of the current user's regions."""
    return _user_rollup(spark, folder, "region", None, user_id)


def user_zone_cohort(
    spark: SparkSession, folder: str, date_from: str = RANGE_FROM, date_to: str = RANGE_TO, user_id: str | None = None
) -> DataFrame:
    """Funnel state counts per user zone over rows sent (cdate) in [from, to]."""
    return _user_rollup(spark, folder, "zone", DateWindow.required(date_from, date_to), user_id)


def user_region_cohort(
    spark: SparkSession, folder: str, date_from: str = RANGE_FROM, date_to: str = RANGE_TO, user_id: str | None = None
) -> DataFrame:
    """Funnel state counts per user region over rows sent (cdate) in [from, to]."""
    return _user_rollup(spark, folder, "region", DateWindow.required(date_from, date_to), user_id)


def admin_dashboard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Headline send counts over all fact rows with window labels."""
    return dashboard.admin_dashboard(_fact(spark, folder), as_of)


def user_dashboard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Headline send counts over fact rows of known dealers."""
    return dashboard.user_dashboard(_fact(spark, folder), _dealers(spark, folder), as_of)


def admin_zone_drilldown(
    spark: SparkSession,
    folder: str,
    zone: str = "total",
    metric: str = "video_click_count",
    date_from: str | None = "2024-12-01",
    date_to: str | None = RANGE_TO,
    page: int = 3,
    limit: int = 10,
    as_of: str = AS_OF,
) -> DataFrame:
    """A page of customer rows meeting ``metric`` by dealer zone, sent within [from, to]; without
    dates, sent within the calendar month of ``as_of``."""
    window = DateWindow.optional(date_from, date_to) or DateWindow.month(as_of)
    rows = drilldown.drill_rows(
        _fact(spark, folder), _dealers(spark, folder), "zone", metric, zone, send_window=window,
    )
    return drilldown.drill_page(rows, "zone", page, limit)


def admin_region_drilldown(
    spark: SparkSession,
    folder: str,
    region: str = "North",
    metric: str = "total_feedback_click_count",
    page: int = 1,
    limit: int = 10,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """A page of customer rows meeting ``metric`` in one dealer region, sent in
    [from, to] when both are given."""
    rows = drilldown.drill_rows(_sent_fact(spark, folder, date_from, date_to), _dealers(spark, folder), "region", metric, region)
    return drilldown.drill_page(rows, "region", page, limit)


def user_region_drilldown(
    spark: SparkSession,
    folder: str,
    region: str = "total",
    metric: str = "video_send_count",
    date_from: str | None = RANGE_FROM,
    date_to: str | None = RANGE_TO,
    page: int = 1,
    limit: int = 10,
    user_id: str | None = None,
) -> DataFrame:
    """A page of customer rows meeting ``metric`` in the current user's regions, sent in
    [from, to] when both are given."""
    rows = drilldown.drill_rows(
        _fact(spark, folder), _dealers(spark, folder), "region", metric, region,
        territories=_user_names(spark, folder, "region", user_id),
        send_window=DateWindow.optional(date_from, date_to),
    )
    return drilldown.drill_page(rows, "region", page, limit)


def user_zone_drilldown(
    spark: SparkSession,
    folder: str,
    zone: str = "total",
    metric: str = "feedback_sms_video_count",
    page: int = 1,
    limit: int = 10,
    date_from: str | None = None,
    date_to: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """A page of customer rows meeting ``metric`` in the current user's zones, sent in
    [from, to] when both are given."""
    rows = drilldown.drill_rows(
        _sent_fact(spark, folder, date_from, date_to), _dealers(spark, folder), "zone", metric, zone,
        territories=_user_names(spark, folder, "zone", user_id),
    )
    return drilldown.drill_page(rows, "zone", page, limit)


def drilldown_sub_total(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """All dealers of the current user's regions with their rows and each region's metric sum."""
    return drilldown.sub_total_rows(
        _fact(spark, folder), _dealers(spark, folder), "region", _user_names(spark, folder, "region", user_id)
    )


def drilldown_page_totals(
    spark: SparkSession,
    folder: str,
    region: str = "North",
    metric: str = "total_feedback_click_count",
    page: int = 1,
    limit: int = 10,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Page envelope of the region drill-down: total rows, distinct dealers, page count."""
    rows = drilldown.drill_rows(_sent_fact(spark, folder, date_from, date_to), _dealers(spark, folder), "region", metric, region)
    return drilldown.page_totals(rows, page, limit)


def drill_with_territory_metrics(
    spark: SparkSession,
    folder: str,
    region: str = "North",
    metric: str = "video_click_count",
    page: int = 1,
    limit: int = 10,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """A region drill-down page with the region's four funnel counts on every row."""
    fact, dealers = _sent_fact(spark, folder, date_from, date_to), _dealers(spark, folder)
    rows = drilldown.drill_rows(fact, dealers, "region", metric, region)
    page_rows = drilldown.drill_page(rows, "region", page, limit).select("id", "dealer_code", "dealer_region")
    metrics = drilldown.territory_metric_counts(fact, dealers, "region", region)
    return drilldown.with_territory_metrics(page_rows, metrics)


def region_metric_count(
    spark: SparkSession,
    folder: str,
    metric: str = "video_click_count",
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Drill rows meeting ``metric`` counted per dealer region."""
    return drilldown.metric_count_by(_sent_fact(spark, folder, date_from, date_to), _dealers(spark, folder), "region", metric)


def drill_page_after(
    spark: SparkSession,
    folder: str,
    region: str = "total",
    metric: str = "total_feedback_click_count",
    date_from: str | None = "2024-06-01",
    date_to: str | None = RANGE_TO,
    after: tuple | None = ("North", 10000000150, None, None, None),
    limit: int = 10,
) -> DataFrame:
    """The region drill-down page after a given row, which may be gone by now; None starts at the top.

    ``after`` is the last row seen: dealer_region, id, dealer_zone, dealer_city, dealer_name. Identical
    rows show once, so pages that follow each other give every row exactly once.
    """
    rows = drilldown.drill_rows(
        _fact(spark, folder), _dealers(spark, folder).distinct(), "region", metric, region,
        send_window=DateWindow.optional(date_from, date_to),
    ).drop("_level")
    place = order_key("dealer_region", REGION_ORDER)
    names = ("dealer_region", "id", "dealer_zone", "dealer_city", "dealer_name")
    keyed = rows.withColumn("page_key", F.struct(place.alias("place"), *names))
    if after is not None:
        after = (REGION_ORDER.index(after[0]) + 1 if after[0] in REGION_ORDER else 0, *after)
        kinds = keyed.schema["page_key"].dataType.fields
        bound = F.struct(*[F.lit(v).cast(k.dataType).alias(k.name) for v, k in zip(after, kinds)])
        keyed = keyed.where(F.col("page_key") > bound)
    return keyed.distinct().orderBy("page_key").limit(limit).drop("page_key")


def user_territory_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All-time funnel state counts of every user's regions and zones: user_id, kind, name and the counts.

    Each region and zone is counted once, then given to all users who may see it.
    """
    grants = territory.current_grants(table(spark, folder, "user_territory").where("user_id IS NOT NULL"))
    names = territory.explode_territories(grants).select("user_id", "kind", "name").distinct()
    counts = [
        rollup.funnel_rollup(_fact(spark, folder), _dealers(spark, folder), level, state_metrics(), with_dealer_count=False)
        .withColumnRenamed(level, "name").withColumn("kind", F.lit(level))
        for level in ("region", "zone")
    ]
    return names.join(counts[0].unionByName(counts[1]), ["kind", "name"]).select("user_id", "kind", "name", *state_metrics())
