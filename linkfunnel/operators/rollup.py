"""Funnel rollups by dealer territory (region or zone).

A fact row belongs to territory T when its dealer_code equals a dealer code listed under T.
The dealer table may list a code twice or under two territories, so the join goes through the
*distinct* (territory, dealer_code) pairs: a repeated dealer never doubles a fact row, and a
dealer under two territories counts in both. Everything is one scan of the fact, one shuffle of
partial aggregates keyed by territory; the pairs side is dimension-sized and broadcast when its
checked size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.order import level_order, order_key
from linkfunnel.sources.tables import broadcast_if_small


def territory_pairs(dealers: DataFrame, level: str) -> DataFrame:
    """Distinct (territory, dealer_code) with a non-NULL territory."""
    return (
        dealers.where(F.col(level).isNotNull())
        .select(level, "dealer_code")
        .distinct()
    )


def facts_by_territory(fact: DataFrame, dealers: DataFrame, level: str) -> DataFrame:
    """Fact rows tagged with each territory they belong to (column named ``level``).

    The pairs are broadcast when small, so a hot dealer holding a large share of the fact is
    never gathered in one task; beyond the size limit the join shuffles on dealer_code and
    adaptive execution splits the hot dealer's partition.
    """
    pairs = broadcast_if_small(territory_pairs(dealers, level))
    return fact.join(pairs, "dealer_code")


def funnel_rollup(
    fact: DataFrame,
    dealers: DataFrame,
    level: str,
    preds: dict[str, Column],
    territories: DataFrame | None = None,
    with_dealer_count: bool = True,
) -> DataFrame:
    """One row per distinct dealer territory with the metric counts.

    Without ``territories`` every territory value of the dealer table appears, NULL included
    (its counts are 0, since NULL matches nothing). With ``territories`` (a one-column frame
    ``name``) only territories named there appear. ``dealer_count`` is the number of dealer
    rows of the territory.

    Dealer rows and tagged fact rows are unioned and summed in one aggregate, so there is no
    join between the group list and the counts: one partial aggregate per task, one small
    shuffle keyed by territory.
    """
    if territories is not None:
        # A territory list is one user's grant: a handful of names, broadcast as is.
        names = F.broadcast(territories.select(F.col("name").alias(level)).distinct())
        dealers = dealers.join(names, level, "left_semi")
    level_order(level)
    zero = F.lit(0).cast("long")
    dim_part = dealers.select(level, F.lit(1).cast("long").alias("dealer_count"), *[zero.alias(m) for m in preds])
    fact_part = facts_by_territory(fact, dealers, level).select(
        level,
        zero.alias("dealer_count"),
        *[F.coalesce(p, F.lit(False)).cast("long").alias(m) for m, p in preds.items()],
    )
    out = dim_part.unionByName(fact_part).groupBy(level).agg(
        *[F.sum(c).alias(c) for c in ["dealer_count", *preds]]
    )
    return out.select(level, *(["dealer_count"] if with_dealer_count else []), *preds)


def report_order(df: DataFrame, level: str) -> list[Column]:
    """Fixed territory order, then the name with NULL first."""
    return [order_key(level, level_order(level)), F.col(level).asc_nulls_first()]


def page(df: DataFrame, level: str, page_no: int, limit: int) -> DataFrame:
    """Rows (page_no-1)*limit+1 .. page_no*limit in report order (top-k, no full sort)."""
    if page_no < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    return df.orderBy(*report_order(df, level)).offset((page_no - 1) * limit).limit(limit)


def funnel_rollup_windows(
    fact: DataFrame, dealers: DataFrame, level: str, windows: dict[str, dict[str, Column]]
) -> DataFrame:
    """Several rollups in one pass: one row per (window name, territory).

    ``windows`` maps a window name to its metric predicates (all windows with the same metric
    names). The fact is scanned and aggregated once with every window's counts side by side;
    the result is then unfolded into one row per window, so adding a window adds columns to
    the aggregate, not another scan.
    """
    flat = {f"{w}__{m}": p for w, preds in windows.items() for m, p in preds.items()}
    names = list(next(iter(windows.values())))
    wide = funnel_rollup(fact, dealers, level, flat)
    per_window = F.array(*[
        F.struct(F.lit(w).alias("window"), *[F.col(f"{w}__{m}").alias(m) for m in names]) for w in windows
    ])
    return wide.select(level, "dealer_count", F.explode(per_window).alias("_w")).select(
        F.col("_w.window").alias("window"), level, "dealer_count", *[F.col(f"_w.{m}").alias(m) for m in names]
    )
