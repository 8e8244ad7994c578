"""Headline dashboards: several windowed send counts from one scan and one global aggregate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow, as_date, label
from linkfunnel.sources.tables import broadcast_if_small


def admin_dashboard(fact: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Send counts over all fact rows (unknown dealers too) for today, week to date, last 15
    days and the whole calendar month, by cdate (video sends) and click_date (feedback sends),
    with the window bounds as yyyy/MM/dd labels."""
    d = as_date(as_of)
    windows = {
        "today": DateWindow.day(d),
        "week": DateWindow.week_to_date(d),
        "last_15_days": DateWindow.last_days(d, 15),
        "month": DateWindow.month(d),
    }
    aggs = []
    for col, suffix in (("cdate", "video_send_count"), ("click_date", "feedback_sms_sent")):
        for name, w in windows.items():
            aggs.append(F.count_if(F.coalesce(w.contains(F.col(col)), F.lit(False))).alias(f"{name}_{suffix}"))
    week_end = windows["week"].start + dt.timedelta(days=6)
    labels = {
        "today_date": label(d),
        "week_start_date": label(windows["week"].start),
        "week_end_date": label(week_end),
        "last_15_days_start_date": label(windows["last_15_days"].start),
        "last_15_days_end_date": label(d),
        "month_start_date": label(windows["month"].start),
        "month_end_date": label(windows["month"].end),
    }
    return fact.select("cdate", "click_date").agg(*aggs).select(
        "*", *[F.lit(v).alias(k) for k, v in labels.items()]
    )


def user_dashboard(fact: DataFrame, dealers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Send counts over fact rows of known dealers (each row once), by v_c_date (video sends)
    and click_date (feedback sends): all time, today, Monday-Sunday week within the year,
    last 15 days without upper end, calendar month."""
    d = as_date(as_of)
    windows = {
        "today": DateWindow.day(d),
        "week": DateWindow.week(d),
        "last_15_days": DateWindow.last_days(d, 15, open_ended=True),
        "month": DateWindow.month(d),
    }
    known = broadcast_if_small(dealers.select("dealer_code").distinct())
    rows = fact.select("dealer_code", "v_c_date", "click_date").join(known, "dealer_code", "left_semi")
    aggs = [
        F.count_if(F.col("v_c_date").isNotNull()).alias("total_video_send_count"),
        F.count_if(F.col("click_date").isNotNull()).alias("total_feedback_sms_sent"),
    ]
    for name, w in windows.items():
        aggs.append(F.count_if(F.coalesce(w.contains(F.col("v_c_date")), F.lit(False))).alias(f"{name}_video_send_count"))
        aggs.append(F.count_if(F.coalesce(w.contains(F.col("click_date")), F.lit(False))).alias(f"{name}_feedback_sms_sent"))
    return rows.agg(*aggs)
