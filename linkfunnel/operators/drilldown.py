"""Drill-downs: the customer rows behind a rollup cell, paged in a stable report order.

Rows are pairs (dealer row d, fact row f) joined on the exact dealer code, so a dealer code
listed twice shows its facts twice, as the dealer table says. Order is the fixed territory
order, then the territory, then the fact id and further dealer columns, so pages never
overlap or skip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow
from linkfunnel.functions.metrics import DRILL_METRICS, drill_metric
from linkfunnel.functions.order import level_order, order_key
from linkfunnel.sources.layout import prune_to_sends
from linkfunnel.sources.tables import FACT_DATE_COLUMNS, broadcast_if_small

# The other dealer columns used to break order ties at each level.
_TIE_BREAK = {"region": ("dealer_zone", "dealer_city"), "zone": ("dealer_region", "dealer_city")}

ALL = "total"


def drill_pairs(fact: DataFrame, dealers: DataFrame, with_copy: bool = False) -> DataFrame:
    """(d, f) pairs with the drill-down projection: fact names and dates, dealer attributes.

    The dealer code appears twice under two names (fact side and dealer side). ``with_copy``
    numbers identical dealer rows (``_copy``) on the dealer side, before the join, so pairs get
    a unique key without ordering the fact rows.
    """
    d = dealers.select(
        F.col("dealer_code").alias("d_code"),
        "dealer_name",
        F.col("region").alias("dealer_region"),
        F.col("zone").alias("dealer_zone"),
        F.col("city").alias("dealer_city"),
    )
    if with_copy:
        same = Window.partitionBy(*[F.col(c) for c in d.columns]).orderBy(F.lit(1))
        d = d.withColumn("_copy", F.row_number().over(same))
    f = fact.select("id", "dealer_code", "cust_name", "mobile", "model_name", *FACT_DATE_COLUMNS)
    return f.join(broadcast_if_small(d), F.col("dealer_code") == F.col("d_code"))


def _columns(with_copy: bool = False) -> list[Column]:
    return [
        F.col("id"),
        F.col("dealer_code").alias("fact_dealer_code"),
        "cust_name",
        "mobile",
        "model_name",
        *FACT_DATE_COLUMNS,
        F.col("d_code").alias("dealer_code"),
        "dealer_name",
        "dealer_region",
        "dealer_zone",
        "dealer_city",
        *(["_copy"] if with_copy else []),
    ]


def drill_rows(
    fact: DataFrame,
    dealers: DataFrame,
    level: str,
    metric: str,
    territory: str = ALL,
    territories: DataFrame | None = None,
    send_window: DateWindow | None = None,
    with_copy: bool = False,
) -> DataFrame:
    """Unordered drill-down rows meeting ``metric``.

    ``territory`` is one name at ``level`` or 'total' for all; ``territories`` (column ``name``)
    further limits them to a user's list; ``send_window`` keeps facts whose cdate is in it;
    ``with_copy`` adds the dealer copy number used by key-set paging.
    """
    pred = drill_metric(metric)
    col = f"dealer_{level}"
    level_order(level)
    if territories is not None:
        # A territory list is one user's grant: a handful of names, broadcast as is.
        names = F.broadcast(territories.select(F.col("name").alias(level)).distinct())
        dealers = dealers.join(names, level, "left_semi")
    if territory != ALL:
        dealers = dealers.where(F.col(level) == F.lit(territory))
    rows = drill_pairs(prune_to_sends(fact, send_window), dealers, with_copy).where(pred)
    if send_window is not None:
        rows = rows.where(send_window.contains(F.col("cdate")))
    return rows.select(*_columns(with_copy)).withColumn("_level", F.col(col))


def drill_order(level: str) -> list[Column]:
    """Report order of drill rows: fixed territory order, territory, fact id, dealer columns."""
    col = f"dealer_{level}"
    return [
        order_key(col, level_order(level)),
        F.col(col).asc_nulls_first(),
        F.col("id"),
        *[F.col(c).asc_nulls_first() for c in _TIE_BREAK[level]],
    ]


def drill_page(rows: DataFrame, level: str, page_no: int, limit: int) -> DataFrame:
    """One page of drill rows in report order: a bounded top-k, no global sort."""
    if page_no < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    return rows.orderBy(*drill_order(level)).offset((page_no - 1) * limit).limit(limit).drop("_level")


def page_totals(rows: DataFrame, page_no: int, limit: int) -> DataFrame:
    """Page envelope over unpaged drill rows: total rows, distinct dealers, page count."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("dealer_code").alias("distinct_dealers"),
    ).select(
        "total_rows",
        "distinct_dealers",
        F.lit(page_no).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("page_limit"),
        F.ceil(F.col("total_rows") / F.lit(limit)).cast("long").alias("total_pages"),
    )


def territory_metric_counts(fact: DataFrame, dealers: DataFrame, level: str, territory: str) -> DataFrame:
    """One row: the four drill metrics counted over distinct fact rows of one territory, or of every
    known dealer for 'total'."""
    inside = F.lit(True) if territory == "total" else F.col(level) == F.lit(territory)
    codes = broadcast_if_small(dealers.where(inside).select("dealer_code").distinct())
    rows = fact.join(codes, "dealer_code", "left_semi")
    return rows.agg(*[F.count_if(F.coalesce(drill_metric(m), F.lit(False))).alias(m) for m in DRILL_METRICS])


def with_territory_metrics(page_rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Put a one-row metrics frame beside every page row."""
    return beside(page_rows, metrics)


def beside(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Append the values of a one-row frame (a global aggregate) to every row of ``rows``.

    The aggregate is computed first (exactly one row, a handful of numbers) and its values
    become literal columns, so the rows need no join at all.
    """
    values = single.first()
    return rows.select(
        "*", *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in single.schema.fields]
    )


def metric_count_by(fact: DataFrame, dealers: DataFrame, level: str, metric: str) -> DataFrame:
    """Drill rows meeting ``metric`` counted per dealer territory (NULL territory kept)."""
    rows = drill_pairs(fact, dealers).where(drill_metric(metric))
    return rows.groupBy(F.col(f"dealer_{level}").alias(level)).agg(F.count(F.lit(1)).alias("metric_count"))


def sub_total_rows(fact: DataFrame, dealers: DataFrame, level: str, territories: DataFrame) -> DataFrame:
    """Every dealer of the listed territories with its fact rows (a NULL row when it has none),
    and per territory the summed state metrics over its rows with a fact.

    The per-territory sum is a keyed aggregate joined back, not a window, so a territory holding
    a large share of rows is still aggregated in parallel.
    """
    # A territory list is one user's grant: a handful of names, broadcast as is.
    names = F.broadcast(territories.select(F.col("name").alias(level)).distinct())
    d = dealers.join(names, level, "left_semi").select(
        F.col("dealer_code").alias("d_code"),
        F.col("region").alias("dealer_region"),
        F.col("zone").alias("dealer_zone"),
        F.col(level).alias("_level"),
    )
    f = fact.select(
        "id",
        "dealer_code",
        (
            F.col("v_c_date").isNotNull().cast("int")
            + F.col("v_click_date").isNotNull().cast("int")
            + F.col("f_click_date").isNotNull().cast("int")
            + (F.col("click_date").isNotNull() & F.col("feedback_date").isNotNull()).cast("int")
        ).alias("_points"),
    )
    # Left join with the small dealer side preserved, written as inner join + dealers without
    # facts, so the fact side is never shuffled for it.
    d = broadcast_if_small(d)
    matched = f.join(d, F.col("d_code") == F.col("dealer_code"))
    # Points are summed per dealer code once; the territory sums and the dealers without facts both
    # come from that.
    per_code = f.groupBy(F.col("dealer_code").alias("f_code")).agg(F.sum("_points").alias("_points"))
    known = d.join(per_code, F.col("d_code") == F.col("f_code"), "left")
    sums = known.groupBy("_level").agg(F.coalesce(F.sum("_points"), F.lit(0)).cast("long").alias("sub_total"))
    lonely = known.where(F.col("f_code").isNull()).select(
        F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("string").alias("dealer_code"),
        "d_code",
        "dealer_region",
        "dealer_zone",
        "_level",
    )
    rows = matched.drop("_points").unionByName(lonely)
    # One row per listed territory, so bounded by the user's list.
    return rows.join(F.broadcast(sums), "_level", "left").select(
        "id",
        F.col("dealer_code").alias("fact_dealer_code"),
        F.col("d_code").alias("dealer_code"),
        "dealer_region",
        "dealer_zone",
        "sub_total",
    )


def keyed_rows(rows: DataFrame, level: str) -> DataFrame:
    """Drill rows (from ``drill_rows(..., with_copy=True)``) with a unique sort key ``page_key``
    for key-set paging: report order, then the dealer copy number for identical rows."""
    col = f"dealer_{level}"
    key = F.struct(
        order_key(col, level_order(level)).alias("_order"),
        F.col(col), F.col("id"), *[F.col(c) for c in _TIE_BREAK[level]], F.col("_copy"),
    )
    return rows.withColumn("page_key", key).drop("_copy", "_level")


def drill_page_after(keyed: DataFrame, after: Row | None, limit: int) -> DataFrame:
    """The ``limit`` rows following the row whose ``page_key`` is ``after`` (None: first page).

    Every task keeps only ``limit`` rows however deep the page, unlike an offset, which keeps
    offset + limit. NULLs sort first, as in the offset pages.
    """
    if limit < 1:
        raise ValueError("limit starts at 1")
    page = keyed
    if after is not None:
        bound = F.struct(*[
            F.lit(after[i]).cast(keyed.schema["page_key"].dataType[i].dataType).alias(f.name)
            for i, f in enumerate(keyed.schema["page_key"].dataType.fields)
        ])
        page = keyed.where(F.col("page_key") > bound)
    return page.orderBy("page_key").limit(limit)
