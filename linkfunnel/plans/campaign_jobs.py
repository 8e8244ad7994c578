"""The campaign flow as batch jobs: customer files -> staging -> outbox -> fact.

Each job reads the current tables, writes its outputs (appends, or a next table version in a
new folder) and returns its main result read back from what it wrote. The ``(spark, folder)``
forms run a job over the tables in ``folder`` with outputs in a fresh run folder under the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import utc_date, utc_literal
from linkfunnel.operators import changes, ingest, mint, send
from linkfunnel.sources import layout
from linkfunnel.sources.storage import run_dir, write_once, write_version
from linkfunnel.sources.tables import table

RUN_DATE = "2024-12-18"
LANDING_PATH = "landing/customer"
# Loads without a campaign of their own use this one.
EXAMPLE_CAMPAIGN = ingest.Campaign("admin", "admin", "https://s.example.net/", "https://s.example.net/")
ACCEPTED_COLUMNS = ("filename", "line_no", "cust_name", "mobile", "frame_no", "dealer_code", "model_name")


# ---- customer files ------------------------------------------------------------------------

def ingest_files(landed: DataFrame, manifest: DataFrame, out: str, campaign: ingest.Campaign, id_base: int = 1,
                 load_ts: dt.datetime | None = None, landing_path: str = LANDING_PATH) -> DataFrame:
    """Load customer files not loaded before.

    Writes accepted rows (new ids from ``id_base`` up, load date/time) to
    ``out/campaign_staging``, rejected rows with their reason to ``out/quarantine``, then one
    row per taken file with its counts to ``out/file_manifest`` (written last, so a file is only
    recorded once its rows are in). Returns the staged rows. ``out`` is the folder of one run: the same run
    repeated after a stop keeps what it finished and adds the rest.
    """
    # One load time for all three outputs of the job.
    ts = utc_literal(load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    taken = ingest.taken_rows(landed, manifest)
    staged = ingest.staging_rows(ingest.with_staging_ids(ingest.accepted_rows(taken), id_base), ts, campaign)
    staged = write_once(staged, f"{out}/campaign_staging")
    write_once(ingest.rejected_rows(taken), f"{out}/quarantine")
    write_once(ingest.manifest_rows(ingest.file_counters(taken), ts, landing_path), f"{out}/file_manifest")
    return staged


def customer_file_ingest(spark: SparkSession, folder: str, out: str | None = None,
                         campaign: ingest.Campaign = EXAMPLE_CAMPAIGN) -> DataFrame:
    """Accepted rows of the landed customer files not loaded before."""
    out = out or run_dir(spark, "customer_file_ingest")
    base = ingest.next_id(*[table(spark, folder, t) for t in ("campaign_staging", "campaign_outbox", "campaign_fact")])
    staged = ingest_files(table(spark, folder, "upload_rows"), table(spark, folder, "file_manifest"), out,
                          campaign, base)
    return staged.select(*ACCEPTED_COLUMNS)


def ingest_file_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected rows per newly taken customer file."""
    taken = ingest.taken_rows(table(spark, folder, "upload_rows"), table(spark, folder, "file_manifest"))
    return ingest.file_counters(taken)


def ingest_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of newly taken customer files by phone failure reason."""
    taken = ingest.taken_rows(table(spark, folder, "upload_rows"), table(spark, folder, "file_manifest"))
    return ingest.reject_reasons(taken)


def phone_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row flagged valid or invalid by the phone rule, with the trimmed phone."""
    return ingest.phone_check(table(spark, folder, "upload_rows"))


def newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed customer file by name."""
    return ingest.newest_file(table(spark, folder, "upload_rows"))


def file_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed customer file with whether it was loaded already."""
    return ingest.file_guard(table(spark, folder, "upload_rows"), table(spark, folder, "file_manifest"))


def name_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names of landed rows and their cleaned forms."""
    return ingest.named(table(spark, folder, "upload_rows"))


# ---- minting ---------------------------------------------------------------------------------

def pending_mint_batch(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """The oldest ``n`` staged customers waiting for links."""
    staging = table(spark, folder, "campaign_staging")
    return mint.oldest_batch(staging, n).select("id", "cust_name", "mobile", "dealer_code", "filename")


def mint_links(staging: DataFrame, outbox: DataFrame, fact: DataFrame, out: str, run_date: str = RUN_DATE,
               code_chars: int = mint.CODE_CHARS) -> DataFrame:
    """Mint codes for every staged row; write them to ``out/campaign_outbox`` and the next staging
    version without them to ``out/campaign_staging``. Returns the minted rows. The same run repeated after
    a stop mints no row again."""
    minted = mint.mint(staging, outbox, fact, run_date, code_chars)
    added = write_once(minted, f"{out}/campaign_outbox")
    write_once(changes.remove_by_id(staging, added), f"{out}/campaign_staging")
    return added


def mint_short_links(spark: SparkSession, folder: str, out: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Two new unique short links for every staged customer, moved to the outbox."""
    out = out or run_dir(spark, "mint_short_links")
    added = mint_links(
        table(spark, folder, "campaign_staging"), table(spark, folder, "campaign_outbox"),
        table(spark, folder, "campaign_fact"), out, run_date,
    )
    return added.select(
        "id", "cust_name", "mobile", "frame_no", "dealer_code", "model_name", "filename",
        "feedback_code", "video_code", "feedback_short_url", "video_short_url", "feedback_url", "video_url",
        "status", "cdate",
    )


def remove_moved_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Staging without the rows that moved on to the outbox or the fact, written as the next
    staging version to ``out/campaign_staging``."""
    out = out or run_dir(spark, "remove_moved_rows")
    staging = table(spark, folder, "campaign_staging")
    kept = changes.remove_by_id(staging, table(spark, folder, "campaign_outbox"), table(spark, folder, "campaign_fact"))
    return write_version(kept, f"{out}/campaign_staging").select("id", "filename", "create_date")


# ---- sending ---------------------------------------------------------------------------------

def record_sends(outbox: DataFrame, replies: DataFrame, fact: DataFrame, out: str) -> DataFrame:
    """Move answered outbox rows to the fact.

    Writes the sent rows as new fact rows to ``out/campaign_fact_added``, writes the next
    outbox version without them to ``out/campaign_outbox`` and replies of unknown rows to
    ``out/send_rejects``. Returns the sent rows with their parsed reply.
    """
    sent = send.send_results(outbox, replies)
    sent = write_once(sent, f"{out}/sent")
    write_once(send.as_fact_rows(sent, fact.columns), f"{out}/campaign_fact_added")
    write_once(outbox.join(sent.select("id"), "id", "left_anti"), f"{out}/campaign_outbox")
    write_once(send.unmatched_replies(replies, outbox), f"{out}/send_rejects")
    return sent


def record_send_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Outbox rows moved to the fact with the newest vendor reply parsed."""
    out = out or run_dir(spark, "record_send_results")
    sent = record_sends(
        table(spark, folder, "campaign_outbox"), table(spark, folder, "send_response"),
        table(spark, folder, "campaign_fact"), out,
    )
    return sent.select("id", "feedback_code", "video_code", "response", "msg_id", "error_status", "error_message", "cdate")


def send_response_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor reply parsed into message id and error fields."""
    return send.parsed_replies(table(spark, folder, "send_response")).select(
        "feedback_code", "ts", "msg_id", "error_status", "error_message", "ok"
    )


def send_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sends by error status and message, on the newest reply of each link."""
    return send.failure_report(table(spark, folder, "send_response"))


def outbox_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows still waiting for a vendor reply."""
    return send.pending(table(spark, folder, "campaign_outbox"), table(spark, folder, "send_response")).select(
        "id", "feedback_code", "cdate"
    )


def vendor_reply_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor health per UTC day of the reply: replies, links answered, failed and ok replies
    (every reply counts, retries included)."""
    parsed = send.parsed_replies(table(spark, folder, "send_response"))
    return parsed.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct("feedback_code").alias("links"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok")).alias("ok"),
    )


# ---- the fact for reports --------------------------------------------------------------------

def fact_typed_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The campaign fact with real dates and times, written by send month to ``out/campaign_fact.parquet``."""
    out = out or run_dir(spark, "fact_typed_publish")
    typed = layout.publish_typed(table(spark, folder, "campaign_fact"), f"{out}/campaign_fact.parquet")
    return typed.select("id", layout.SEND_MONTH, "cdate", "v_c_date", "click_date", "v_click_date", "f_click_date",
                        "feedback_date", *layout.EVENT_TIMES)
