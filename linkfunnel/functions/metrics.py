"""The five funnel metrics, in the three readings reports use.

* event-date reading: a metric happened inside a date window, each on its own date column;
* state reading: a metric happened at all (its date is present);
* drill-down reading: the state reading of the four metrics a drill-down can filter on.

All builders expect a *silver* fact (see ``linkfunnel.sources.tables.silver_fact``), whose date
columns are ``DateType`` with NULL for "not happened".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow

FUNNEL_METRICS = (
    "video_send_count",
    "video_click_count",
    "total_feedback_sms_sent",
    "total_feedback_click_count",
    "feedback_sms_video_count",
)

DRILL_METRICS = (
    "video_send_count",
    "video_click_count",
    "total_feedback_click_count",
    "feedback_sms_video_count",
)


def event_date_metrics(window: DateWindow) -> dict[str, Column]:
    """Each metric's event falls in ``window``; sends are read on cdate (both send metrics)."""
    f = F.col
    return {
        "video_send_count": window.contains(f("cdate")),
        "video_click_count": window.contains(f("v_click_date")),
        "total_feedback_sms_sent": window.contains(f("cdate")),
        "total_feedback_click_count": window.contains(f("f_click_date")),
        "feedback_sms_video_count": f("click_date").isNotNull() & window.contains(f("feedback_date")),
    }


def state_metrics() -> dict[str, Column]:
    """Each metric's event has happened (its date is present)."""
    f = F.col
    return {
        "video_send_count": f("v_c_date").isNotNull(),
        "video_click_count": f("v_click_date").isNotNull(),
        "total_feedback_sms_sent": f("click_date").isNotNull(),
        "total_feedback_click_count": f("f_click_date").isNotNull(),
        "feedback_sms_video_count": f("click_date").isNotNull() & f("feedback_date").isNotNull(),
    }


def drill_metric(name: str) -> Column:
    """Predicate of a drill-down metric; unknown names are refused before any plan is built."""
    if name not in DRILL_METRICS:
        raise ValueError(f"unknown metric {name!r}; expected one of {', '.join(DRILL_METRICS)}")
    return state_metrics()[name]


def counts(preds: dict[str, Column]) -> list[Column]:
    """``count_if`` per predicate, NULL predicates counting as false."""
    return [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in preds.items()]
