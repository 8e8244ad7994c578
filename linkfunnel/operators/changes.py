"""Keyed changes folded into tables: clicks and feedback into the fact, user edits, deletes.

Tables are Parquet, so a fold produces the next version of the table: the old rows joined with
a change set that has one row per key, old values kept where no change matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.dates import utc_date_text, utc_time_text
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import geo, links
from linkfunnel.sources.storage import write_once
from linkfunnel.sources.tables import broadcast_if_small

_CLICK_SIDES = {
    # kind: (code column, counter, date, time, city, state, country) of the fact
    "feedback": ("feedback_code", "feedback_count", "f_click_date", "f_click_time",
                 "feedback_click_city", "feedback_click_state", "feedback_click_country"),
    "video": ("video_code", "video_count", "v_click_date", "v_click_time",
              "video_click_city", "video_click_state", "video_click_country"),
}

CLICK_COLUMNS = ("id",) + tuple(c for side in _CLICK_SIDES.values() for c in side[1:])


def click_changes(clicks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per clicked code: distinct clicks, and the newest click's UTC date, time and place.

    The range lookup runs on one row per code, not on every hit.
    """
    return click_changes_from(links.clicks_per_code(clicks), ranges)


def click_changes_from(per_code: DataFrame, ranges: DataFrame) -> DataFrame:
    """``click_changes`` from per-code aggregates (code, clicks, newest struct(ts, event_id, ip)). Where ``newest`` is
    NULL the date is too: the fold then counts the clicks and keeps the last click that the fact has."""
    newest = per_code.select(
        "code",
        "clicks",
        utc_date_text("newest.ts").alias("click_date"),
        utc_time_text("newest.ts").alias("click_time"),
        F.col("newest.ip").alias("ip"),
    )
    return geo.locate(newest, "ip", ranges).drop("ip")


def _apply_updates(fact: DataFrame, updates: DataFrame, values: dict[str, Column], stage: str | None) -> DataFrame:
    """Join per-id updates to the fact once and replace the given columns; others unchanged.

    Only slim (id, code) projections of the fact met the changes, so the wide fact is joined a
    single time, on id. With ``stage`` the update set is first written there and read back: it
    is computed once, and its real file size decides the join. Below the broadcast limit the
    wide fact is not shuffled at all; above it the join shuffles on id.
    """
    if stage is not None:
        updates = write_once(updates, stage)
    out = fact.join(broadcast_if_small(updates), "id", "left").withColumns(values)
    return out.select(*fact.columns)


def fold_clicks(fact: DataFrame, changes: DataFrame, stage: str | None = None,
                owners: DataFrame | None = None) -> DataFrame:
    """Next fact version: counters grow by the link's distinct clicks; the newest click's date,
    time and place replace the old ones when the link had clicks. Other columns unchanged.

    ``stage`` is a new folder for the per-row update set (see ``_apply_updates``), ``owners`` the fact's
    ``links.link_owners`` when already computed: with them the fold reads the wide fact once."""
    owners = (owners if owners is not None else links.link_owners(fact)).where("counts")
    click = F.struct(F.col("clicks").alias("n"), F.col("click_date").alias("d"), F.col("click_time").alias("t"),
                     "city", "state", "country")
    hits = changes.join(owners, "code").groupBy(F.col("fact_id").alias("id")).agg(
        *(F.max(F.when(F.col("kind") == kind, click)).alias(f"_{kind}") for kind in _CLICK_SIDES))
    values: dict[str, Column] = {}
    for kind, (_, count_col, date_col, time_col, city, state, country) in _CLICK_SIDES.items():
        c = F.col(f"_{kind}")
        newer = c.d.isNotNull()
        values.update({
            count_col: F.col(count_col) + F.coalesce(c.n, F.lit(0)),
            date_col: F.when(newer, c.d).otherwise(F.col(date_col)),
            time_col: F.when(newer, c.t).otherwise(F.col(time_col)),
            city: F.when(newer, c.city).otherwise(F.col(city)),
            state: F.when(newer, c.state).otherwise(F.col(state)),
            country: F.when(newer, c.country).otherwise(F.col(country)),
        })
    return _apply_updates(fact, hits, values, stage)


FEEDBACK_TARGETS = ("feedback_answer1", "feedback_answer2", "feedback_answer3", "feedback_answer4",
                    "feedback_answer5", "feedback_date", "feedback_time")


def newest_post_per_code(posts: DataFrame) -> DataFrame:
    """Per trimmed code, the newest post (greatest ts, then event_id) as struct ``p``."""
    return posts.select(
        strip_ws("code").alias("code"),
        F.struct(
            "ts", "event_id",
            *[F.col(f"answer{i}").alias(f"feedback_answer{i}") for i in range(1, 6)],
            utc_date_text("ts").alias("feedback_date"),
            utc_time_text("ts").alias("feedback_time"),
        ).alias("p"),
    ).groupBy("code").agg(F.max("p").alias("p"))


def fold_feedback(fact: DataFrame, newest: DataFrame, stage: str | None = None, owners: DataFrame | None = None,
                  last: DataFrame | None = None) -> DataFrame:
    """Next fact version: the newest post through either of a row's codes replaces all five
    answers (NULLs too) and the feedback date and time; rows without a post keep theirs.

    ``stage`` is a new folder for the per-row update set (see ``_apply_updates``), ``owners`` the fact's
    ``links.link_owners`` when already computed. ``last`` has the newest post per code that the fact holds already
    (code, last struct(ts, event_id)): a row whose last post is newer than its new ones keeps it."""
    owners = (owners if owners is not None else links.link_owners(fact)).select("code", F.col("fact_id").alias("id"))
    # The newest post over both codes of a row: a keyed max over at most two rows per id.
    updates = owners.join(newest, "code").groupBy("id").agg(F.max("p").alias("_p"))
    if last is not None:
        held = owners.join(last, "code").groupBy("id").agg(F.max("last").alias("_last"))
        older = F.struct("_p.ts", "_p.event_id") < F.col("_last")
        updates = updates.join(held, "id", "left").select(
            "id", F.when(F.coalesce(older, F.lit(False)), F.lit(None)).otherwise(F.col("_p")).alias("_p"))
    hit = F.col("_p").isNotNull()
    return _apply_updates(
        fact, updates, {c: F.when(hit, F.col(f"_p.{c}")).otherwise(F.col(c)) for c in FEEDBACK_TARGETS}, stage
    )


def unmatched_posts(posts: DataFrame, fact: DataFrame) -> DataFrame:
    """Posts whose trimmed code is no link of the fact: the rejects of the feedback fold.

    The link codes are first cut to the posted codes (broadcast when small), so the anti join
    meets only codes that were posted.
    """
    posted = posts.select(strip_ws("code").alias("code")).distinct()
    known = links.codes_of(fact).join(broadcast_if_small(posted), "code", "left_semi").distinct()
    return posts.join(broadcast_if_small(known.select(F.col("code").alias("_link"))),
                      strip_ws("code") == F.col("_link"), "left_anti").drop("_link")


def newest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per ``key``, all columns unchanged (keyed aggregate)."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*others), order_col).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in others]
    )


def remove_by_id(rows: DataFrame, *moved: DataFrame) -> DataFrame:
    """Rows whose id is in none of ``moved``: a keyed delete as an anti join."""
    out = rows
    for m in moved:
        out = out.join(m.select("id").distinct(), "id", "left_anti")
    return out.select(*rows.columns)


def remove_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose ``on`` columns match no row of ``keys``: a keyed delete (e.g. a product taken
    off every cart) as an anti join; NULL keys never match, so such rows stay."""
    return rows.join(keys.select(*on).distinct(), on, "left_anti").select(*rows.columns)


#: What an edit of a portal user replaces; all of it must be given.
USER_FIELDS = ("name", "email_id", "mobile", "department", "emp_code")


def complete_edit() -> Column:
    """Whether an edit gives every field; a text of blanks counts as given."""
    given = F.lit(True)
    for c in USER_FIELDS:
        given = given & F.coalesce(F.col(c) != "", F.lit(False))
    return given


def apply_user_edits(users: DataFrame, edits: DataFrame) -> DataFrame:
    """``users`` (one row per user_id) after ``edits`` (edit_id, user_id and the user fields) in order of edit_id.

    A complete edit replaces all fields; an incomplete one is refused as a whole. Other columns, rights among them,
    stay. Two columns are added: ``applied`` and ``refused``, the numbers of either.
    """
    per_user = edits.groupBy("user_id").agg(
        F.max(F.when(complete_edit(), F.struct("edit_id", *USER_FIELDS))).alias("_edit"),
        F.count_if(complete_edit()).alias("applied"), F.count_if(~complete_edit()).alias("refused"))
    edited = F.col("_edit").isNotNull()
    return users.join(per_user, "user_id", "left").withColumns(
        {c: F.when(edited, F.col(f"_edit.{c}")).otherwise(F.col(c)) for c in USER_FIELDS}
        | {c: F.coalesce(c, F.lit(0)) for c in ("applied", "refused")}).drop("_edit")


def rejected_user_edits(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that change nothing, with the ``reason``: 'incomplete' or 'unknown user'."""
    known = users.select(F.col("user_id").alias("_user"), F.lit(True).alias("_known"))
    found = edits.join(known, F.col("user_id") == F.col("_user"), "left")
    return found.where(F.col("_known").isNull() | ~complete_edit()).withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown user").otherwise("incomplete")).drop("_user", "_known")
