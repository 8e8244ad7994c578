"""Campaign tables: where they live, their silver (typed) views and size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import present_date

CAMPAIGN_TABLES = (
    "dealer_dim",
    "app_users",
    "user_territory",
    "ip_ranges",
    "upload_rows",
    "file_manifest",
    "campaign_staging",
    "campaign_outbox",
    "send_response",
    "campaign_fact",
    "click_log",
    "feedback_log",
)

# Date columns of the fact that reports read as dates.
FACT_DATE_COLUMNS = ("cdate", "v_c_date", "v_click_date", "f_click_date", "click_date", "feedback_date")

# Dimension-sized sides (dealers, territories, IP ranges) are broadcast only when the optimizer's
# size estimate is below this many bytes; beyond it the join stays a shuffle join, with AQE
# splitting skewed partitions. The estimate of an aggregate or filter is an upper bound of its
# input, so a side that passes is truly small; Parquet sizes are compressed, so the limit is
# kept well below what executors could hold. The session setting below overrides it.
BROADCAST_BYTE_LIMIT = 32 << 20
BROADCAST_SETTING = "spark.linkfunnel.broadcastBytes"
# Without a plan estimate (e.g. a remote session) the check counts at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One campaign table stored as ``<folder>/<name>.parquet``, with the files it has now."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def silver_fact(fact: DataFrame, columns: tuple[str, ...] = FACT_DATE_COLUMNS) -> DataFrame:
    """The fact with its text dates parsed: present dates as DateType, absent ones NULL. Columns that are dates
    already stay as they are, so that filters on them reach the scan."""
    kinds = dict(fact.dtypes)
    return fact.withColumns({c: present_date(c) for c in columns if kinds[c] != "date"})


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no job runs), or None when not available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None,
                       max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only when its size is checked to be small.

    The check uses the plan's size estimate against ``max_bytes`` (default: the session's
    ``spark.linkfunnel.broadcastBytes`` or 32 MB); without an estimate it reads at most
    ``max_rows + 1`` rows. A larger side is left to a shuffle join.
    """
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTE_LIMIT)))
    size = estimated_bytes(df)
    small = size <= max_bytes if size is not None else df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df

