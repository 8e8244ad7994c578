"""Ledgers of events that were handled, so that a growing log can be folded into the fact again and again.

A ledger has one row per event: event_id, ts, code, and ``linked``, whether the event found its link and is in the
fact. An event without a link stays open: the next run tries it again, as its customer may have been sent by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import utc
from linkfunnel.sources.tables import broadcast_if_small

LEDGER = "event_id long, ts timestamp_ntz, code string, linked boolean"


def empty_ledger(spark: SparkSession) -> DataFrame:
    """The ledger of a fact that no log was folded into."""
    return spark.createDataFrame([], LEDGER)


def open_events(log: DataFrame, code: Column, ledger: DataFrame) -> DataFrame:
    """Events of ``log`` that the fact does not hold yet, each once, with their link ``code`` and with ``known``:
    whether an earlier run had the event and found no link for it."""
    once = log.withColumn("code", code).dropDuplicates(["event_id"])
    before = ledger.select("event_id", F.col("linked").alias("_linked"))
    return once.join(before, "event_id", "left").where(F.col("_linked").isNull() | ~F.col("_linked")).withColumn(
        "known", F.col("_linked").isNotNull()).drop("_linked")


def with_linked(events: DataFrame, owners: DataFrame) -> DataFrame:
    """``events`` with ``linked``: whether their code is a link in ``owners``.

    The links meet the distinct codes only, and the events then meet the unknown ones, so that no task gets all
    clicks of a hot link.
    """
    codes = events.select("code").distinct()
    unknown = codes.join(owners.select("code").distinct(), "code", "left_anti").select(
        F.col("code").alias("_code"), F.lit(True).alias("_unknown"))
    return events.join(broadcast_if_small(unknown), F.col("code").eqNullSafe(F.col("_code")), "left").withColumn(
        "linked", F.col("_unknown").isNull()).drop("_code", "_unknown")


def next_ledger(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """``ledger`` after a run that handled the open ``events`` (with ``linked``)."""
    return ledger.where("linked").unionByName(events.select("event_id", utc("ts").alias("ts"), "code", "linked"))


def newest_applied(ledger: DataFrame) -> DataFrame:
    """Per code the newest event that the fact holds: code, last struct(ts, event_id)."""
    return ledger.where("linked").groupBy("code").agg(F.max(F.struct("ts", "event_id")).alias("last"))


def new_clicks_per_code(clicks: DataFrame, last: DataFrame) -> DataFrame:
    """Per code: the number of open ``clicks`` and the newest of them, NULL if the fact holds a newer one (``last``)."""
    per_code = clicks.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("clicks"), F.max(F.struct(utc("ts").alias("ts"), "event_id", "ip")).alias("newest"))
    newer = F.col("last").isNull() | (F.struct("newest.ts", "newest.event_id") > F.col("last"))
    return per_code.join(last, "code", "left").select("code", "clicks", F.when(newer, F.col("newest")).alias("newest"))
