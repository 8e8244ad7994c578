"""What happened to a customer, in order, and the customer's card for support staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import joined_time, present_date, utc
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import changes, links
from linkfunnel.operators.numbering import numbered
from linkfunnel.sources.storage import run_dir
from linkfunnel.sources.tables import broadcast_if_small, table

#: Events of a customer in the order in which they follow each other at the same time.
STEPS = ("sent", "video", "form", "answer")


def _events(fact: DataFrame, clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """id, event, step, event_time and event_id of everything that happened to the rows of ``fact``."""
    owners = links.link_owners(fact)
    step = lambda name: [F.lit(name).alias("event"), F.lit(STEPS.index(name)).alias("step")]
    event = lambda rows, columns: rows.select(F.col("fact_id").alias("id"), *columns, utc("ts").alias("event_time"), "event_id")
    sent = fact.select("id", *step("sent"), joined_time(present_date("cdate"), "ctime").alias("event_time"),
                       F.lit(None).cast("long").alias("event_id"))
    once = links.click_codes(clicks.select("event_id", "ts", "url")).dropDuplicates(["event_id"])
    found = sent
    for kind, name in ((links.VIDEO, "video"), (links.FEEDBACK, "form")):
        own = owners.where(F.col("counts") & (F.col("kind") == kind)).select("code", "fact_id")
        found = found.unionByName(event(once.join(broadcast_if_small(own), "code"), step(name)))
    answers = posts.select("event_id", "ts", strip_ws("code").alias("code")).dropDuplicates(["event_id"])
    return found.unionByName(event(answers.join(owners.select("code", "fact_id").distinct(), "code"), step("answer")))


def customer_timeline(spark: SparkSession, folder: str, link: str | None = None, out: str | None = None) -> DataFrame:
    """Every customer's events in order: message sent, video watched, form opened, feedback given.

    With the code of a short ``link`` only that customer's events appear.
    """
    fact = table(spark, folder, "campaign_fact").select("id", "cdate", "ctime", "feedback_code", "video_code", "feedback_url", "video_url")
    if link is not None:
        fact = customers_of(fact, link)
    events = _events(fact, table(spark, folder, "click_log"), table(spark, folder, "feedback_log"))
    order = [F.col("event_time").asc_nulls_first(), F.col("step"), F.col("event_id").asc_nulls_first()]
    return numbered(events, "id", order, "event_no", f"{out or run_dir(spark, 'customer_timeline')}/ranges").select(
        "id", "event_no", "event", "event_time", "event_id")


def customers_of(fact: DataFrame, link: str) -> DataFrame:
    """The fact rows whose feedback link or video link has the code ``link``."""
    return fact.where((F.col("feedback_code") == link) | (F.col("video_code") == link))


def customer_by_link(spark: SparkSession, folder: str, link: str) -> DataFrame:
    """The card of the customer behind a short ``link``: name, phone, model, dealer and newest answers, also for
    customers who have not answered."""
    fact = customers_of(table(spark, folder, "campaign_fact"), link)
    posts = table(spark, folder, "feedback_log")
    codes = F.broadcast(links.codes_of(fact).distinct())  # two codes a customer
    newest = changes.newest_post_per_code(posts.join(codes, strip_ws(posts.code) == codes.code, "left_semi"))
    dealers = table(spark, folder, "dealer_dim").groupBy("dealer_code").agg(F.min("dealer_name").alias("dealer_name"))
    answers = [f"feedback_answer{k}" for k in range(1, 6)]
    return changes.fold_feedback(fact, newest).join(dealers, "dealer_code", "left").select(
        "id", "cust_name", "mobile", "frame_no", "model_name", "dealer_code", "dealer_name", *answers)
