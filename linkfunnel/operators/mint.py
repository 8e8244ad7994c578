"""Minting short links: two new unique codes per staged customer (feedback and video).

A code is a number in hex: the customer's id and the kind of link, mixed by a keyed permutation (a Feistel network).
Different customers thus have different codes by construction, and the same customer always gets the same ones, also
on a retry. Only codes that were given out in another way can be in the way. The permutation is turned back on them,
which tells the one id that each would hit; that id uses its next number. So older codes are read once and not
shuffled, however many there are.

Codes too short for that (see ``fits``) are hashes, and those that meet are drawn again in rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.operators import links
from linkfunnel.sources.storage import run_dir, write_once
from linkfunnel.sources.tables import broadcast_if_small

SHORT_LINK_BASE = "https://s.example.net/"
CODE_CHARS = 10
MAX_ROUNDS = 64


#: Numbers that each link has in reserve, as a power of two, and rounds of mixing.
SPARE_BITS, MIXES = 3, 4
KINDS = ("feedback", "video")


def _mix(half: Column, turn: int, bits: int) -> Column:
    return F.xxhash64(half, F.lit(turn)).bitwiseAND((1 << bits) - 1)


def permuted(number: Column, bits: int) -> Column:
    """A number below 2 ** ``bits`` (even) mixed into another one; different numbers stay different."""
    half = bits // 2
    left, right = F.shiftright(number, half), number.bitwiseAND((1 << half) - 1)
    for turn in range(MIXES):
        left, right = right, left.bitwiseXOR(_mix(right, turn, half))
    return F.shiftleft(left, half).bitwiseOR(right)


def unpermuted(number: Column, bits: int) -> Column:
    """The number that :func:`permuted` turns into ``number``."""
    half = bits // 2
    left, right = F.shiftright(number, half), number.bitwiseAND((1 << half) - 1)
    for turn in reversed(range(MIXES)):
        left, right = right.bitwiseXOR(_mix(left, turn, half)), left
    return F.shiftleft(left, half).bitwiseOR(right)


def fits(last_id: int, code_chars: int) -> bool:
    """Whether codes of this length have a number for each id up to ``last_id``, kind and reserve."""
    return 0 <= last_id < 1 << 4 * code_chars - 1 - SPARE_BITS


def permuted_codes(ids: DataFrame, taken: DataFrame, code_chars: int = CODE_CHARS) -> DataFrame:
    """(id, kind, code) for both kinds of every id (column id, unique, see :func:`fits`), none of them in ``taken``."""
    bits = 4 * code_chars
    id_bits = bits - 1 - SPARE_BITS
    number = lambda spare: F.shiftleft(spare, id_bits + 1).bitwiseOR(F.shiftleft("id", 1)).bitwiseOR(F.col("side"))
    first, last = ids.agg(F.min("id"), F.max("id")).first()
    old = taken.where(F.col("code").rlike(rf"^[0-9a-f]{{{code_chars}}}\z"))
    back = old.select(unpermuted(F.conv("code", 16, 10).cast("long"), bits).alias("n")).select(
        F.shiftright("n", 1).bitwiseAND((1 << id_bits) - 1).alias("id"), F.col("n").bitwiseAND(1).alias("side"),
        F.shiftright("n", id_bits + 1).alias("spare"))
    hit = back.where(F.col("id").between(first or 0, last or 0)).groupBy("id", "side").agg(F.collect_set("spare").alias("used"))
    hit = write_once(hit, f"{run_dir(ids.sparkSession, 'mint')}/hit")  # a handful, whatever the number of old codes
    links_of = ids.select("id", F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("side"))
    spares = F.array(*(F.lit(k).cast("long") for k in range(1 << SPARE_BITS)))
    free = F.array_min(F.array_except(spares, F.coalesce("used", F.array().cast("array<bigint>"))))
    free = F.coalesce(free, F.raise_error(F.lit("no free code left for a link")).cast("long"))
    code = F.lower(F.lpad(F.hex(permuted(number(F.col("spare")), bits)), code_chars, "0"))
    return links_of.join(broadcast_if_small(hit), ["id", "side"], "left").withColumn("spare", free).select(
        "id", F.when(F.col("side") == 0, KINDS[0]).otherwise(KINDS[1]).alias("kind"), code.alias("code"))


def _candidates(pending: DataFrame, code_chars: int) -> DataFrame:
    digest = F.sha2(F.concat_ws("|", "kind", F.col("id").cast("string"), F.col("salt").cast("string")), 256)
    return pending.withColumn("code", F.substring(digest, 1, code_chars))


def existing_codes(*tables: DataFrame) -> DataFrame:
    """Every feedback and video code already used by the given outbox / fact tables."""
    out = None
    for t in tables:
        part = links.codes_of(t)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def assign_codes(ids: DataFrame, taken: DataFrame | Callable[[DataFrame], DataFrame], code_chars: int = CODE_CHARS,
                 max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, kind, code) for both kinds of every id: unique, and none of them in ``taken``.

    ``taken`` is a frame of used codes, or a function giving the used codes among a frame of
    candidate codes (for an index that can be read selectively).

    Each round is written to a run folder under the shared checkpoint folder and read back, so
    lineage and plan statistics stay one round deep and a lost executor recomputes one round
    at most. Codes accepted so far are all rounds' winners, read as one table.
    """
    spark = ids.sparkSession
    base = run_dir(spark, "mint-rounds")
    pending = ids.select(
        "id", F.explode(F.array(F.lit("feedback"), F.lit("video"))).alias("kind"), F.lit(0).alias("salt")
    )
    if not callable(taken):
        fixed = taken.select("code").distinct()

        def taken(candidates: DataFrame) -> DataFrame:
            return fixed

    by_code = Window.partitionBy("code")
    for r in range(max_rounds):
        cand = _candidates(pending, code_chars)
        used = taken(cand).select("code")
        if r > 0:
            used = used.unionByName(_winners(spark, base).select("code"))
        # One shuffle by code per round: the window and the join with used codes share it.
        marked = (
            cand
            .withColumn("_first", F.min(F.struct("id", "kind")).over(by_code))
            .join(used.select("code", F.lit(True).alias("_used")), "code", "left")
            .select("id", "kind", "salt", "code",
                    ((F.struct("id", "kind") == F.col("_first")) & F.col("_used").isNull()).alias("_won"))
        )
        marked.write.parquet(f"{base}/round={r}")
        pending = spark.read.parquet(f"{base}/round={r}").where(~F.col("_won")).select(
            "id", "kind", (F.col("salt") + 1).alias("salt")
        )
        if pending.isEmpty():
            return _winners(spark, base)
    raise RuntimeError(f"codes still colliding after {max_rounds} rounds; use longer codes")


def _winners(spark, base: str) -> DataFrame:
    return spark.read.parquet(base).where("_won").select("id", "kind", "code")


def minted_rows(staging: DataFrame, codes: DataFrame, cdate: str, ctime: str = "00:00:00",
                final_message: str = "final_message") -> DataFrame:
    """Staging rows with their codes, shaped as outbox rows (status '1', send date ``cdate``)."""
    wide = codes.groupBy("id").agg(
        F.max(F.when(F.col("kind") == "feedback", F.col("code"))).alias("feedback_code"),
        F.max(F.when(F.col("kind") == "video", F.col("code"))).alias("video_code"),
    )

    def blank(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    return staging.join(wide, "id").select(
        "id",
        "cust_name",
        blank("mobile").alias("mobile"),
        blank("frame_no").alias("frame_no"),
        blank("dealer_code").alias("dealer_code"),
        blank("model_name").alias("model_name"),
        "admin_id",
        "user_id",
        "filename",
        F.concat(F.coalesce("feedback_url", F.lit("")), "feedback_code").alias("feedback_url"),
        F.concat(F.lit(SHORT_LINK_BASE), "feedback_code").alias("feedback_short_url"),
        "feedback_code",
        F.concat(F.coalesce("video_url", F.lit("")), "video_code").alias("video_url"),
        F.concat(F.lit(SHORT_LINK_BASE), "video_code").alias("video_short_url"),
        "video_code",
        F.lit(final_message).alias("final_message"),
        F.lit("1").alias("status"),
        F.lit(cdate).alias("cdate"),
        F.lit(ctime).alias("ctime"),
    )


def oldest_batch(staging: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` staged rows with the smallest id: a top-k, not a global sort."""
    return staging.orderBy("id").limit(n)


def mint(staging: DataFrame, outbox: DataFrame, fact: DataFrame, cdate: str,
         code_chars: int = CODE_CHARS, logged: DataFrame | None = None) -> DataFrame:
    """Outbox rows for every staged row, codes unique against outbox and fact, both kinds, and against the
    codes in ``logged`` (column code) if given."""
    taken = existing_codes(outbox, fact)
    if logged is not None:
        taken = taken.unionByName(logged)
    last_id = staging.agg(F.max("id")).first()[0] or 0
    codes = (permuted_codes if fits(last_id, code_chars) else assign_codes)(staging.select("id"), taken, code_chars)
    return minted_rows(staging, codes, cdate)
