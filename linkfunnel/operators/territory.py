"""User territories: the grant log folded to current grants, and the names they list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.text import split_list

# Grant-log column holding each level's comma list.
LIST_COLUMN = {"region": "region_name", "zone": "location"}


def _list_column(level: str) -> str:
    try:
        return LIST_COLUMN[level]
    except KeyError:
        raise ValueError(f"unknown territory level {level!r}; use 'region' or 'zone'") from None


def current_grants(grants: DataFrame) -> DataFrame:
    """One row per user_id: the grant with the greatest change_id, plus first/last change times.

    A plain keyed aggregate (partial aggregation before the shuffle), not a window.
    """
    return grants.groupBy("user_id").agg(
        F.max_by(F.struct("region_name", "location", "changed_at"), "change_id").alias("cur"),
        F.min_by("changed_at", "change_id").alias("created"),
        F.count(F.lit(1)).alias("changes"),
    ).select(
        "user_id",
        F.col("cur.region_name").alias("region_name"),
        F.col("cur.location").alias("location"),
        F.col("cur.changed_at").alias("changed_at"),
        "created",
        "changes",
    )


def latest_grant(grants: DataFrame) -> DataFrame:
    """The single newest grant row of the whole log (greatest change_id): a top-1, no full sort."""
    return grants.orderBy(F.col("change_id").desc()).limit(1)


def territory_names(grant_rows: DataFrame, level: str) -> DataFrame:
    """Distinct territory names (column ``name``) listed by the given grant rows at ``level``."""
    return (
        grant_rows.select(F.explode(split_list(_list_column(level))).alias("name"))
        .distinct()
    )


def user_names(grants: DataFrame, level: str, user_id: str | None = None) -> DataFrame:
    """Names granted at ``level`` by the newest grant of ``user_id``, or of the whole log without one,
    marked for broadcast.

    They come from a single grant row, so their size is bounded by that row's list text.
    """
    own = grants if user_id is None else grants.where(F.col("user_id") == F.lit(user_id))
    return F.broadcast(territory_names(latest_grant(own), level))


def explode_territories(current: DataFrame) -> DataFrame:
    """(user_id, kind, position, name) for every listed region and zone of current grants."""
    parts = []
    for kind, col in LIST_COLUMN.items():
        parts.append(
            current.select(
                "user_id",
                F.lit(kind).alias("kind"),
                F.posexplode(split_list(col)).alias("pos", "name"),
            ).select("user_id", "kind", (F.col("pos") + 1).cast("int").alias("position"), "name")
        )
    return parts[0].unionByName(parts[1])


def territory_table(grants: DataFrame) -> DataFrame:
    """Current territory row per user: arrays, their ', ' text forms, created/modified stamps.

    ``modified`` is the newest change time when the user changed the grant at least once.
    """
    return (
        current_grants(grants)
        .select(
            "user_id",
            split_list("region_name").alias("regions"),
            split_list("location").alias("zones"),
            "created",
            F.when(F.col("changes") >= 2, F.col("changed_at")).alias("modified"),
        )
        .select(
            "user_id",
            "regions",
            "zones",
            F.array_join("regions", ", ").alias("region_text"),
            F.array_join("zones", ", ").alias("zone_text"),
            "created",
            "modified",
        )
    )


def unknown_names(current: DataFrame, dealers: DataFrame) -> DataFrame:
    """Granted names (per user and kind) that no dealer region or zone carries, exact text."""
    listed = explode_territories(current).select("user_id", "kind", "name").distinct()
    known = (
        dealers.select(F.lit("region").alias("kind"), F.col("region").alias("name"))
        .unionByName(dealers.select(F.lit("zone").alias("kind"), F.col("zone").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return listed.join(known, ["kind", "name"], "left_anti").select("user_id", "kind", "name")
