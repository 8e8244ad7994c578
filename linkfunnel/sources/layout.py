"""Physical layout of the campaign fact: partitioned by send month, with real dates and times.

Reports that keep only rows sent within a date range (send cohorts, drill-downs with a send
window) then read only the matching month folders: the filter on the partition column is
applied to the file listing, before any file is opened. A fact without the column is read
whole, with the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow, joined_time, present_date
from linkfunnel.sources.storage import write_once
from linkfunnel.sources.tables import silver_fact

SEND_MONTH = "send_month"

# Event times of the typed fact: the date and time columns that each one joins.
EVENT_TIMES = {
    "sent_at": ("cdate", "ctime"),
    "video_clicked_at": ("v_click_date", "v_click_time"),
    "form_clicked_at": ("f_click_date", "f_click_time"),
    "answered_at": ("feedback_date", "feedback_time"),
}


def send_month(cdate: Column | str = "cdate") -> Column:
    """First day of the send month of a text send date; NULL when the date is absent."""
    return F.trunc(present_date(cdate), "month")


def write_fact(fact: DataFrame, path: str) -> None:
    """Write a fact version partitioned by send month (rows without a send date in the NULL folder)."""
    fact.withColumn(SEND_MONTH, send_month()).write.mode("errorifexists").partitionBy(SEND_MONTH).parquet(path)


def publish_typed(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` at ``path`` by send month with its text dates as dates and the event times added.

    Every row stays, and so do all other columns. Reports read such a fact like the text one, without parsing
    dates, and skip row groups by date. Rows are dealt by month first, large months to several tasks.
    """
    typed = silver_fact(fact)
    typed = typed.withColumns({name: joined_time(*parts) for name, parts in EVENT_TIMES.items()})
    typed = typed.withColumn(SEND_MONTH, F.trunc("cdate", "month")).hint("rebalance", SEND_MONTH)
    return write_once(typed, path, [SEND_MONTH])


def prune_to_sends(fact: DataFrame, window: DateWindow | None) -> DataFrame:
    """Keep only the send-month partitions that can hold a send date inside ``window``.

    Only a partition filter: the exact send-date test stays with the caller. Facts without the
    partition column are returned unchanged.
    """
    if window is None or SEND_MONTH not in fact.columns:
        return fact
    month = F.col(SEND_MONTH).cast("date")
    cond = month >= F.lit(window.start.replace(day=1))
    if window.end is not None:
        cond = cond & (month <= F.lit(window.end.replace(day=1)))
    return fact.where(cond)
