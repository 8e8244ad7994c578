"""Counts that are stored per day or month, so that reports over any range of dates need not read the fact.

Daily funnel counts add up over days, and a changed row is taken off its old days and put on its new ones. Distinct
customers don't add up: for them a sketch is stored per month, and sketches of any months merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import FUNNEL_METRICS
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators.rollup import facts_by_territory, territory_pairs
from linkfunnel.sources.storage import exists
from linkfunnel.sources.tables import broadcast_if_small, silver_fact

LEVELS = ("region", "zone")
#: The metric that a report counts on the same days as another one, and so is not stored.
SAME_DAYS = {"total_feedback_sms_sent": "video_send_count"}
#: Sketch size as a power of two: 0.8% standard error.
SKETCH_BITS = 14


def daily_counts(fact: DataFrame, dealers: DataFrame) -> DataFrame:
    """Rows of a silver ``fact`` per territory, metric and day: kind, name, metric, day, n.

    A row counts on one day per metric: that of the sending, the last video click, the last form click, and the answer
    if its form was sent. Rows are counted per dealer first, so that a hot dealer meets its territories as few rows.
    """
    answered = F.when(F.col("click_date").isNotNull(), F.col("feedback_date"))
    days = {"video_send_count": F.col("cdate"), "video_click_count": F.col("v_click_date"),
            "total_feedback_click_count": F.col("f_click_date"), "feedback_sms_video_count": answered}
    event = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), d.alias("day")) for m, d in days.items())))
    per_dealer = (fact.select("dealer_code", event.alias("e")).where("e.day is not null")
                  .groupBy("dealer_code", "e.metric", "e.day").agg(F.count(F.lit(1)).alias("n")))
    pairs = None
    for level in LEVELS:
        part = territory_pairs(dealers, level).select(F.lit(level).alias("kind"), F.col(level).alias("name"), "dealer_code")
        pairs = part if pairs is None else pairs.unionByName(part)
    return per_dealer.join(broadcast_if_small(pairs), "dealer_code").groupBy("kind", "name", "metric", "day").agg(
        F.sum("n").alias("n"))


def refreshed_counts(counts: DataFrame, before: DataFrame, after: DataFrame, dealers: DataFrame) -> DataFrame:
    """Daily ``counts`` once the rows ``before`` of the fact have changed to ``after``; other rows are not read."""
    taken = daily_counts(before, dealers).withColumn("n", -F.col("n"))
    changed = counts.unionByName(taken).unionByName(daily_counts(after, dealers))
    return changed.groupBy("kind", "name", "metric", "day").agg(F.sum("n").alias("n")).where("n != 0")


def report_from_counts(counts: DataFrame, dealers: DataFrame, level: str, window: DateWindow) -> DataFrame:
    """The funnel report per region or zone over ``window``, each metric on its own date, from daily counts alone."""
    in_window = counts.where((F.col("kind") == level) & window.contains(F.col("day")))
    sums = in_window.groupBy(F.col("name").alias(level)).agg(*(
        F.sum(F.when(F.col("metric") == SAME_DAYS.get(m, m), F.col("n"))).alias(m) for m in FUNNEL_METRICS))
    names = dealers.groupBy(level).agg(F.count(F.lit(1)).alias("dealer_count"))
    return names.join(sums, level, "left").fillna(0, list(FUNNEL_METRICS)).select(level, "dealer_count", *FUNNEL_METRICS)


def month_sketches(fact: DataFrame, dealers: DataFrame) -> DataFrame:
    """Sketches of the distinct phones of a silver ``fact`` per region and send month: region, month, phones."""
    sent = fact.where("cdate is not null").select(
        "dealer_code", F.trunc("cdate", "month").alias("month"), F.nullif(strip_ws("mobile"), F.lit("")).alias("phone"))
    return facts_by_territory(sent, dealers, "region").groupBy("region", "month").agg(
        F.hll_sketch_agg("phone", SKETCH_BITS).alias("phones"))


def add_months(spark: SparkSession, fact: DataFrame, dealers: DataFrame, path: str) -> DataFrame:
    """Add the send months of ``fact`` that the sketches at ``path`` lack; sketches of other months are not touched.

    A fact that is laid out by send month is read for the new months only. A month must be over when it is added.
    """
    text = silver_fact(fact, ("cdate",))
    months = [r.month for r in text.select(F.trunc("cdate", "month").alias("month")).distinct().collect() if r.month]
    known = {r.month for r in spark.read.parquet(path).select("month").distinct().collect()} if exists(spark, path) else set()
    if new := sorted(set(months) - known):
        rows = text.where(F.trunc("cdate", "month").isin(new))
        empty = spark.createDataFrame([(None, m, None) for m in new], "region string, month date, phones binary")
        month_sketches(rows, dealers).unionByName(empty).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def reach_by_span(sketches: DataFrame, dealers: DataFrame) -> DataFrame:
    """Estimated distinct phones per region and span of months: region, from_month, to_month, phones."""
    spark = sketches.sparkSession
    months = [r.month for r in sketches.select("month").distinct().orderBy("month").collect()]
    spans = [(m, a, b) for i, a in enumerate(months) for j, b in enumerate(months[i:], i) for m in months[i:j + 1]]
    spans = spark.createDataFrame(spans, "month date, from_month date, to_month date")
    regions = dealers.where("region is not null").select("region").distinct()
    none = regions.select("region", F.explode(F.array(*map(F.lit, months)) if months else F.array().cast("array<date>")).alias("month"),
                          F.lit(None).cast("binary").alias("phones"))
    merged = sketches.where("region is not null").unionByName(none).join(F.broadcast(spans), "month").groupBy(
        "region", "from_month", "to_month").agg(F.hll_union_agg("phones").alias("phones"))
    return merged.withColumn("phones", F.coalesce(F.hll_sketch_estimate("phones").cast("double"), F.lit(0.0)))
