"""Data-quality audits and funnel analytics over the campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow, as_date, present_date, seconds_of_day, utc, week_start
from linkfunnel.functions.text import normalize_code, phone_valid, shorter_than_bytes, strip_ws
from linkfunnel.operators import links, rollup
from linkfunnel.sources.storage import run_dir, write_once
from linkfunnel.sources.tables import broadcast_if_small, silver_fact, table


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return silver_fact(table(spark, folder, "campaign_fact"))


# ---- audits ----------------------------------------------------------------------------------

def orphan_fact_dealers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact dealer codes (NULL and '' too) the dealer table does not know, with row counts."""
    per_code = table(spark, folder, "campaign_fact").groupBy("dealer_code").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = broadcast_if_small(table(spark, folder, "dealer_dim").select(F.col("dealer_code").alias("_k")).distinct())
    return per_code.join(known, F.col("dealer_code") == F.col("_k"), "left_anti")


def dealer_dim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dealer codes listed more than once, with how many regions and zones they claim."""
    dealers = table(spark, folder, "dealer_dim")
    return dealers.groupBy("dealer_code").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.countDistinct("region").alias("regions"),
        F.countDistinct("zone").alias("zones"),
    ).where(F.col("dim_rows") >= 2)


def link_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used more than once across outbox and fact, both kinds; empty when all are unique."""
    uses = links.codes_of(table(spark, folder, "campaign_outbox")).unionByName(
        links.codes_of(table(spark, folder, "campaign_fact"))
    )
    return uses.groupBy("code").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= 2)


def dealer_code_normalized_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fact dealer codes that miss the dealer table only by case or outer white space."""
    per_code = table(spark, folder, "campaign_fact").groupBy("dealer_code").agg(F.count(F.lit(1)).alias("fact_rows"))
    dim_codes = table(spark, folder, "dealer_dim").select("dealer_code").distinct()
    exact = broadcast_if_small(dim_codes.select(F.col("dealer_code").alias("_k")))
    loose = broadcast_if_small(dim_codes.select(normalize_code("dealer_code").alias("normalized")).distinct())
    missing = per_code.join(exact, F.col("dealer_code") == F.col("_k"), "left_anti")
    return missing.withColumn("normalized", normalize_code("dealer_code")).join(loose, "normalized").select(
        "dealer_code", "normalized", "fact_rows"
    )


def short_text_audit(spark: SparkSession, folder: str, limit: int = 60) -> DataFrame:
    """Per feedback question: answers given, those under ``limit`` bytes and longer ones, and the
    longest, to find where customers write freely. Blank answers don't count."""
    measures = []
    for q in range(1, 6):
        answer = F.col(f"answer{q}")
        given, short = strip_ws(answer) != "", shorter_than_bytes(answer, limit)
        measures.append(F.struct(
            F.lit(q).alias("question"),
            F.count_if(given).alias("answers_given"),
            F.count_if(given & short).alias("short_answers"),
            F.count_if(given & ~short).alias("long_answers"),
            F.coalesce(F.max(F.when(given, F.octet_length(answer))), F.lit(0)).cast("long").alias("longest_bytes"),
        ))
    return table(spark, folder, "feedback_log").agg(F.array(*measures).alias("m")).select(F.inline("m"))


# ---- funnel analytics --------------------------------------------------------------------------

def file_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: rows sent, videos sent, clicks and feedback received."""
    f = F.col
    return _fact(spark, folder).groupBy("filename").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(f("v_c_date").isNotNull()).alias("video_sent"),
        F.count_if(f("v_click_date").isNotNull()).alias("video_clicked"),
        F.count_if(f("f_click_date").isNotNull()).alias("feedback_clicked"),
        F.count_if(f("feedback_date").isNotNull()).alias("feedback_given"),
    )


def model_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle model: rows, clicks, feedback and the feedback click rate."""
    f = F.col
    out = _fact(spark, folder).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(f("v_click_date").isNotNull()).alias("video_clicked"),
        F.count_if(f("f_click_date").isNotNull()).alias("feedback_clicked"),
        F.count_if(f("feedback_date").isNotNull()).alias("feedback_given"),
    )
    return out.withColumn("feedback_click_rate", f("feedback_clicked").cast("double") / f("sent"))


def dealer_leaderboard_topk(spark: SparkSession, folder: str, date_from: str = "2024-12-01",
                            date_to: str = "2024-12-18", k: int = 10) -> DataFrame:
    """The ``k`` dealer codes with most feedback link clicks dated in [from, to], ranked."""
    w = DateWindow.of(date_from, date_to)
    counts = (
        _fact(spark, folder)
        .where(F.col("dealer_code").isNotNull() & w.contains(F.col("f_click_date")))
        .groupBy("dealer_code")
        .agg(F.count(F.lit(1)).alias("feedback_clicks"))
    )
    order = [F.col("feedback_clicks").desc(), F.col("dealer_code")]
    return links.ranked(counts.orderBy(*order).limit(k), order).select("rank", "dealer_code", "feedback_clicks")


def monthly_region_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and calendar month, each funnel metric counted on its own event month.

    Each fact row is unfolded into its (metric, month) events, so one scan and one partial
    aggregate serve all metrics.
    """
    fact = _fact(spark, folder)
    events = F.array(
        F.struct(F.lit(0).alias("m"), F.trunc("cdate", "month").alias("month")),
        F.struct(F.lit(1).alias("m"), F.trunc("v_click_date", "month").alias("month")),
        F.struct(F.lit(2).alias("m"), F.trunc("f_click_date", "month").alias("month")),
        F.struct(
            F.lit(3).alias("m"),
            F.when(F.col("click_date").isNotNull(), F.trunc("feedback_date", "month")).alias("month"),
        ),
    )
    tagged = rollup.facts_by_territory(fact.select("dealer_code", "cdate", "v_click_date", "f_click_date",
                                                   "click_date", "feedback_date"), table(spark, folder, "dealer_dim"), "region")
    unfolded = tagged.select("region", F.explode(events).alias("e")).where(F.col("e.month").isNotNull())
    names = ["video_send_count", "video_click_count", "total_feedback_click_count", "feedback_sms_video_count"]
    return unfolded.groupBy("region", F.col("e.month").alias("month")).agg(
        *[F.count_if(F.col("e.m") == i).alias(n) for i, n in enumerate(names)]
    )


def feedback_answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to each of the five feedback questions tallied over rows with feedback."""
    fact = _fact(spark, folder).where(F.col("feedback_date").isNotNull())
    answers = F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(f"feedback_answer{q}").alias("answer")) for q in range(1, 6)
    ])
    return fact.select(F.explode(answers).alias("a")).groupBy(
        F.col("a.question").cast("int").alias("question"), F.col("a.answer").alias("answer")
    ).agg(F.count(F.lit(1)).alias("rows"))


def click_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per whole-day delay from send to first feedback link click."""
    fact = _fact(spark, folder).where(F.col("cdate").isNotNull() & F.col("f_click_date").isNotNull())
    return fact.groupBy(F.datediff("f_click_date", "cdate").cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_mobiles(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer phones per dealer region (HyperLogLog++, relative sd ``rsd``).

    Sketches merge per task before the shuffle, so the cost does not grow with distinct phones.
    """
    dealers = table(spark, folder, "dealer_dim")
    phones = table(spark, folder, "campaign_fact").select("dealer_code", F.nullif(strip_ws("mobile"), F.lit("")).alias("phone"))
    per_region = rollup.facts_by_territory(phones, dealers, "region").groupBy("region").agg(
        F.approx_count_distinct("phone", rsd).alias("phones")
    )
    regions = dealers.where(F.col("region").isNotNull()).select("region").distinct()
    return regions.join(per_region, "region", "left").select(
        "region", F.coalesce("phones", F.lit(0)).cast("long").alias("phones")
    )


def approx_click_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of send-to-feedback-click delay (days) per dealer region.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n/accuracy).
    """
    fact = _fact(spark, folder).where(F.col("cdate").isNotNull() & F.col("f_click_date").isNotNull())
    delays = fact.select("dealer_code", F.datediff("f_click_date", "cdate").alias("delay"))
    q = rollup.facts_by_territory(delays, table(spark, folder, "dealer_dim"), "region").groupBy("region").agg(
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("region", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def dealer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per known dealer code: rows sent, video and feedback link clicks, feedback given, and the
    feedback click rate, to compare dealers on response. Each fact row counts once per code."""
    f = F.col
    known = broadcast_if_small(table(spark, folder, "dealer_dim").select("dealer_code").distinct())
    rows = _fact(spark, folder).join(known, "dealer_code", "left_semi")
    out = rows.groupBy("dealer_code").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(f("v_click_date").isNotNull()).alias("video_clicked"),
        F.count_if(f("f_click_date").isNotNull()).alias("feedback_clicked"),
        F.count_if(f("feedback_date").isNotNull()).alias("feedback_given"),
    )
    return out.withColumn("feedback_click_rate", f("feedback_clicked").cast("double") / f("sent"))


def feedback_answers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to each feedback question tallied per dealer region, for regional follow-up.

    Rows with a present feedback date count once per region of their dealer (a dealer listed
    under two regions counts in both, a repeated dealer row never twice); answers exactly as
    stored, NULL its own group.
    """
    fact = _fact(spark, folder).where(F.col("feedback_date").isNotNull())
    tagged = rollup.facts_by_territory(
        fact.select("dealer_code", *[f"feedback_answer{q}" for q in range(1, 6)]), table(spark, folder, "dealer_dim"), "region"
    )
    answers = F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(f"feedback_answer{q}").alias("answer")) for q in range(1, 6)
    ])
    return tagged.select("region", F.explode(answers).alias("a")).groupBy(
        "region", F.col("a.question").cast("int").alias("question"), F.col("a.answer").alias("answer")
    ).agg(F.count(F.lit(1)).alias("rows"))


def send_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per outbox day: rows, rows the vendor answered, and the average, median and greatest seconds
    from a row's date and time to its newest reply.

    Rows without a valid time count as answered but have no delay.
    """
    newest = table(spark, folder, "send_response").groupBy("feedback_code").agg(F.max(utc("ts")).alias("replied"))
    rows = table(spark, folder, "campaign_outbox").select(
        present_date("cdate").alias("day"), seconds_of_day("ctime").alias("at"), "feedback_code"
    ).where(F.col("day").isNotNull())
    since_midnight = F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("replied"))
    delay = since_midnight - F.col("at") * F.lit(1_000_000).cast("long")  # whole microseconds add up exactly
    return rows.join(newest, "feedback_code", "left").withColumn("delay", delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("outbox_rows"),
        F.count("replied").alias("answered"),
        (F.avg("delay") / 1e6).alias("avg_seconds"),
        (F.median("delay") / 1e6).alias("median_seconds"),
        (F.max("delay") / 1e6).alias("max_seconds"),
    )


def weekly_cohort_response(spark: SparkSession, folder: str, as_of: str = "2024-12-18") -> DataFrame:
    """Per week of sending and week since: rows sent, and how many had clicked or answered by then, so
    that campaigns of different age compare.

    Rows are first counted by the week of each event; only those counts are spread over later weeks.
    """
    today = F.lit(as_date(as_of))
    week = F.col("send_week")

    def weeks_after(event: str):
        late = F.floor(F.datediff(F.col(event), week) / 7).cast("int")
        return F.when(F.col(event) <= today, F.greatest(late, F.lit(0)))

    sent = _fact(spark, folder).where(F.col("cdate") <= today).withColumn("send_week", week_start(F.col("cdate")))
    counted = sent.groupBy("send_week", weeks_after("f_click_date").alias("click"),
                           weeks_after("feedback_date").alias("answer")).agg(F.count(F.lit(1)).alias("n"))
    names = ("sent", "clicked", "answered")
    events = F.array(*[
        F.struct(at.alias("since"), *[(F.col("n") if m == name else F.lit(0).cast("long")).alias(m) for m in names])
        for name, at in zip(names, (F.lit(0), F.col("click"), F.col("answer")))
    ])
    sums = [F.sum(m).alias(m) for m in names]
    by_week = counted.select("send_week", F.inline(events)).where("since IS NOT NULL").groupBy("send_week", "since").agg(*sums)
    last = F.floor(F.datediff(today, week) / 7).cast("int")
    spread = by_week.select("send_week", F.explode(F.sequence("since", last)).alias("week_no"), *names)
    out = spread.groupBy("send_week", "week_no").agg(*sums)
    return out.withColumn("click_rate", F.col("clicked").cast("double") / F.col("sent"))


def customer_file_balance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per customer file, whether its accepted customers are in staging, outbox or fact, each as often as accepted.

    Lines of loaded files whose customers are missing go to ``out/missing_customers``, to be loaded again.
    """
    out = out or run_dir(spark, "customer_file_balance")
    landed, manifest = table(spark, folder, "upload_rows"), table(spark, folder, "file_manifest")
    customer = [F.col("filename"), F.coalesce(strip_ws("mobile"), F.lit("")).alias("phone"), F.coalesce("frame_no", F.lit("")).alias("frame")]
    places = {"staged": "campaign_staging", "waiting": "campaign_outbox", "sent": "campaign_fact"}
    one = lambda on: F.lit(int(on)).cast("long")
    rows = landed.select(*customer, one(True).alias("landed"), phone_valid("mobile").cast("long").alias("accepted"),
                         *(one(False).alias(p) for p in places))
    for place, name in places.items():
        rows = rows.unionByName(table(spark, folder, name).select(
            *customer, one(False).alias("landed"), one(False).alias("accepted"), *(one(p == place).alias(p) for p in places)))
    numbers = ["accepted", *places]
    per_customer = rows.groupBy("filename", "phone", "frame").agg(*(F.sum(c).alias(c) for c in ("landed", *numbers)))
    short = F.col("accepted") - sum(F.col(p) for p in places)
    per_customer = write_once(per_customer.withColumn("missing", F.greatest(short, F.lit(0))).withColumn(
        "surplus", F.greatest(-short, F.lit(0))), f"{out}/customers")
    loaded = broadcast_if_small(manifest.select("filename").distinct().withColumn("loaded", F.lit(True)))

    gone = per_customer.where("missing > 0").join(loaded, "filename", "left_semi").select("filename", "phone", "frame", "missing")
    nth = F.row_number().over(Window.partitionBy("filename", "phone", "frame").orderBy("line_no"))
    lines = landed.where(phone_valid("mobile")).select("*", *customer[1:]).join(gone, ["filename", "phone", "frame"])
    write_once(lines.withColumn("_nth", nth).where("_nth <= missing").select(*landed.columns), f"{out}/missing_customers")

    files = per_customer.groupBy("filename").agg(*(F.sum(c).alias(c) for c in ("landed", *numbers, "missing", "surplus")))
    return files.where("landed > 0").join(loaded, "filename", "left").select(
        "filename", F.coalesce("loaded", F.lit(False)).alias("loaded"), *numbers, "missing", "surplus")
