"""Structured Streaming forms of the campaign flow: file intake, minting, sends, clicks, feedback.

Every job is a checkpointed query whose micro-batches are written once per batch id (see
``partials``); a stop and restart resumes from the checkpoint without loss or repeats. Click events are
dropped by id in the query's state store, so each counts once however late it comes. Each job has a reader
that turns its outputs into the same result as the batch job over the whole input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkfunnel.functions.dates import hours_between, utc_date, utc_literal
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import changes, ingest, links, mint, send
from linkfunnel.sources import customer_csv
from linkfunnel.sources.storage import exists, run_dir, write_version
from linkfunnel.sources.tables import broadcast_if_small
from linkfunnel.streaming.partials import compact, earlier, merged, read_partials, write_partial


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: str | None) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


# A stream keeps its state in as many partitions as there are shuffle partitions at its first start, and each
# micro-batch opens and writes them all, however few rows it has. So there are at most this many, whatever the size of
# the tables that the session is set for. A cluster of many cores wants more: the session setting below overrides it.
STATE_PARTITIONS = 48
STATE_SETTING = "spark.linkfunnel.statePartitions"


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Bound the state partitions of a stream started within; the session keeps its own shuffle partitions."""
    shuffle = "spark.sql.shuffle.partitions"
    own = spark.conf.get(shuffle)
    spark.conf.set(shuffle, str(min(int(own), int(spark.conf.get(STATE_SETTING, str(STATE_PARTITIONS))))))
    try:
        yield
    finally:
        spark.conf.set(shuffle, own)


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


# Link codes are lower-case hex, so an index partitioned by the first characters of the code has
# at most 16 ** LINK_PREFIX_CHARS folders, and one for texts that are no such code. Larger link
# tables want a longer prefix.
LINK_PREFIX_CHARS = 2
CODE_INDEX = "code string, prefix string"


def _prefix(prefix_chars: int):
    start = F.substring("code", 1, prefix_chars)
    return F.when(start.rlike(rf"^[0-9a-f]{{{prefix_chars}}}\z"), start).otherwise(F.lit("other"))


def write_code_index(codes: DataFrame, path: str, prefix_chars: int = LINK_PREFIX_CHARS) -> str:
    """Write rows keyed by ``code`` partitioned by code prefix, once per stream start.

    Rows are dealt by prefix first, so that a folder has few files however many tasks write. Without codes there is
    no file at all: :func:`lookup_codes` gives the schema."""
    dealt = codes.select("code", _prefix(prefix_chars).alias("prefix")).hint("rebalance", "prefix")
    dealt.write.partitionBy("prefix").parquet(path)
    return path


def lookup_codes(wanted: DataFrame, index_path: str, prefix_chars: int) -> DataFrame:
    """Index rows whose code is among ``wanted`` codes, reading only the folders they touch.

    The touched prefixes are at most 16 ** prefix_chars + 1 short strings, so listing them on the
    driver is bounded whatever the batch size; the folders are then pruned at listing time.
    """
    return _lookup(wanted, wanted.sparkSession.read.schema(CODE_INDEX).parquet(index_path), prefix_chars)


def _lookup(wanted: DataFrame, index: DataFrame, prefix_chars: int) -> DataFrame:
    codes = wanted.select("code").where(F.col("code").isNotNull()).distinct()
    touched = [r[0] for r in codes.select(_prefix(prefix_chars)).distinct().collect()]
    pruned = index.where(F.col("prefix").isin(touched)).drop("prefix")
    return pruned.join(broadcast_if_small(codes), "code", "left_semi")


def write_link_index(fact: DataFrame, path: str, prefix_chars: int = LINK_PREFIX_CHARS) -> str:
    """(code, kind) of every link of the fact as a prefix-partitioned index."""
    return write_code_index(links.link_kinds(fact), path, prefix_chars)


def _without_link(coded: DataFrame, index_path: str, prefix_chars: int) -> DataFrame:
    """Rows of a micro-batch whose ``code`` is NULL or no link.

    The links meet the distinct codes only. The unknown ones among them are written, so that their real size decides
    the join, and the rows then meet these few: a hot link's rows are never gathered in one task.
    """
    codes = coded.select("code").where(F.col("code").isNotNull()).distinct()
    unknown = codes.join(lookup_codes(codes, index_path, prefix_chars).select("code"), "code", "left_anti")
    unknown = write_version(unknown, run_dir(coded.sparkSession, "unknown-codes")).withColumn("_unknown", F.lit(True))
    found = coded.join(broadcast_if_small(unknown), "code", "left")
    return found.where(F.col("code").isNull() | F.col("_unknown")).select(*coded.columns)


# ---- clicks ------------------------------------------------------------------------------------

def _start_clicks(spark: SparkSession, source: str, schema, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  trigger: str | None, max_files: int | None) -> StreamingQuery:
    """Run ``handler`` on the events of every micro-batch that no earlier one had, each once.

    The ids of taken events are in the query's state store, dealt by id, where each new event is looked up by key: a
    micro-batch costs the same however many events came before, and an event counts once however late it comes. The
    RocksDB store, which :func:`linkfunnel.session.build_session` sets, keeps them on disk.
    """
    events = _source(spark, source, schema, max_files).dropDuplicates(["event_id"])
    with _few_state_partitions(spark):
        return _start(events, checkpoint, handler, trigger)


def run_click_dedup(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                    trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Write each click event once to ``out/events``; :func:`distinct_clicks` reads them."""
    write = lambda events, batch_id: write_partial(events, f"{out}/events", batch_id)
    return _start_clicks(spark, source, schema, checkpoint, write, trigger, max_files)


def distinct_clicks(spark: SparkSession, out: str) -> DataFrame:
    """All click events that the stream has taken, each once."""
    return read_partials(spark, f"{out}/events").drop("batch")


def run_click_counters(spark: SparkSession, source: str, schema, fact: DataFrame, out: str, checkpoint: str,
                       trigger: str | None = None, max_files: int | None = None,
                       prefix_chars: int = LINK_PREFIX_CHARS) -> StreamingQuery:
    """Per batch: distinct clicks and newest click per code to ``out/click_partials``; clicks of
    unknown links to ``out/click_rejects``. The link index is written once per start."""
    index = write_link_index(fact, run_dir(spark, "link-index"), prefix_chars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        coded = links.click_codes(batch)
        per_code = coded.where(F.col("code").isNotNull()).groupBy("code").agg(
            F.count(F.lit(1)).alias("clicks"), F.max(F.struct("ts", "event_id", "ip")).alias("newest")
        )
        write_partial(per_code, f"{out}/click_partials", batch_id)
        rejects = _without_link(coded, index, prefix_chars).select("event_id", "ts", "url", "ip", "code")
        write_partial(rejects, f"{out}/click_rejects", batch_id)

    return _start_clicks(spark, source, schema, checkpoint, handle, trigger, max_files)


def click_state(spark: SparkSession, out: str) -> DataFrame:
    """Per code: all distinct clicks so far and the newest click."""
    parts = read_partials(spark, f"{out}/click_partials")
    return merged(parts, ["code"], [F.sum("clicks").alias("clicks"), F.max("newest").alias("newest")])


def counters_result(spark: SparkSession, out: str, fact: DataFrame, ranges: DataFrame) -> DataFrame:
    """The fact folded with the click state: equal to the batch click fold over the same clicks."""
    return changes.fold_clicks(
        fact, changes.click_changes_from(click_state(spark, out), ranges), stage=run_dir(spark, "click-updates"))


def run_daily_clicks(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                     max_delay_hours: float = 48.0, trigger: str | None = None,
                     max_files: int | None = None) -> StreamingQuery:
    """Per batch: on-time clicks counted per (code, UTC day) to ``out/daily_partials``; clicks
    received later than the allowance to ``out/late_clicks``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_time = hours_between("received_at", "ts") <= F.lit(max_delay_hours)
        coded = links.click_codes(batch)
        counts = coded.where(on_time & F.col("code").isNotNull()).groupBy("code", utc_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("clicks")
        )
        write_partial(counts, f"{out}/daily_partials", batch_id)
        write_partial(batch.where(~on_time), f"{out}/late_clicks", batch_id)

    return _start_clicks(spark, source, schema, checkpoint, handle, trigger, max_files)


def daily_result(spark: SparkSession, out: str, fact: DataFrame) -> DataFrame:
    """Distinct on-time link clicks per day and kind from the merged partials."""
    per = merged(read_partials(spark, f"{out}/daily_partials"), ["code", "day"], [F.sum("clicks").alias("clicks")])
    return per.join(links.link_kinds(fact), "code").groupBy("day", "kind").agg(
        F.sum("clicks").cast("long").alias("clicks")
    )


# ---- feedback ----------------------------------------------------------------------------------

def run_feedback_stream(spark: SparkSession, source: str, schema, fact: DataFrame, out: str, checkpoint: str,
                        trigger: str | None = None, max_files: int | None = None,
                        prefix_chars: int = LINK_PREFIX_CHARS) -> StreamingQuery:
    """Per batch: the newest post per code to ``out/feedback_partials``; posts of unknown links
    to ``out/feedback_rejects``. The link index is written once per start."""
    index = write_link_index(fact, run_dir(spark, "link-index"), prefix_chars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partial(changes.newest_post_per_code(batch), f"{out}/feedback_partials", batch_id)
        coded = batch.withColumn("code", strip_ws("code"))
        write_partial(_without_link(coded, index, prefix_chars), f"{out}/feedback_rejects", batch_id)

    return _start(_source(spark, source, schema, max_files), checkpoint, handle, trigger)


def feedback_result(spark: SparkSession, out: str, fact: DataFrame) -> DataFrame:
    """The fact with the newest post per link applied (newer posts win over older batches)."""
    newest = merged(read_partials(spark, f"{out}/feedback_partials"), ["code"], [F.max("p").alias("p")])
    return changes.fold_feedback(fact, newest, stage=run_dir(spark, "feedback-updates"))


# ---- sends -------------------------------------------------------------------------------------

def run_send_stream(spark: SparkSession, source: str, schema, outbox_source: str, outbox_schema, fact_columns: list[str],
                    out: str, checkpoint: str, trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Write each outbox row to the fact (``out/campaign_fact_added``) once, when it and its first reply are both there.

    Outbox rows and replies are two streams, joined by link code. The join keeps either side in its state until the
    other arrives, so a reply may come before its row. Later replies of a row change no fact row: see
    :func:`run_reply_stream`."""
    first = _source(spark, source, schema, max_files).dropDuplicates(["feedback_code"])
    rows = _source(spark, outbox_source, outbox_schema, max_files).dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each row has its reply beside it: the batch is read once, since each reading may run the join again.
        sent = batch.withColumns(send.sent_columns())
        write_partial(send.as_fact_rows(sent, fact_columns), f"{out}/campaign_fact_added", batch_id)

    with _few_state_partitions(spark):
        return _start(rows.join(first, "feedback_code"), checkpoint, handle, trigger)


def run_reply_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str, trigger: str | None = None,
                     max_files: int | None = None) -> StreamingQuery:
    """Per batch: the newest reply per link code to ``out/reply_partials``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = send.newest_replies(batch).select("feedback_code", F.struct("ts", "body").alias("r"))
        write_partial(newest, f"{out}/reply_partials", batch_id)

    return _start(_source(spark, source, schema, max_files), checkpoint, handle, trigger)


def _all_replies(spark: SparkSession, out: str) -> DataFrame:
    newest = merged(read_partials(spark, f"{out}/reply_partials"), ["feedback_code"], [F.max("r").alias("r")])
    return newest.select("feedback_code", "r.ts", "r.body")


def sent_facts(spark: SparkSession, out: str) -> DataFrame:
    """The fact rows of the send stream, each with its newest reply over all batches of the reply stream."""
    rows = read_partials(spark, f"{out}/campaign_fact_added").drop("batch")
    return send.as_fact_rows(send.send_results(rows.drop("response", "msg_id"), _all_replies(spark, out)), rows.columns)


def waiting_replies(spark: SparkSession, out: str) -> DataFrame:
    """Newest replies whose outbox row has not arrived."""
    return send.unmatched_replies(_all_replies(spark, out), read_partials(spark, f"{out}/campaign_fact_added"))


# ---- minting -----------------------------------------------------------------------------------

def run_mint_stream(spark: SparkSession, source: str, schema, outbox: DataFrame, fact: DataFrame, out: str,
                    checkpoint: str, run_date: str, code_chars: int = mint.CODE_CHARS,
                    trigger: str | None = None, max_files: int | None = None,
                    prefix_chars: int = LINK_PREFIX_CHARS) -> StreamingQuery:
    """Per batch of staged rows: codes unique against outbox, fact and earlier batches, appended
    to ``out/campaign_outbox``; minted ids to ``out/staging_removed`` (staging deletes).

    Codes already used by outbox and fact go to a prefix-partitioned index once per start, and
    each batch adds its minted codes to a second one (``out/minted_codes``, one folder per
    batch); a micro-batch checks its candidates against the index folders they touch only.
    """
    index = write_code_index(mint.existing_codes(outbox, fact), run_dir(spark, "code-index"), prefix_chars)
    minted_index = f"{out}/minted_codes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        before = earlier(read_partials(s, f"{out}/campaign_outbox"), batch_id)
        rows = batch if before is None else batch.join(before.select("id"), "id", "left_anti")

        def used_among(candidates: DataFrame) -> DataFrame:
            used = lookup_codes(candidates, index, prefix_chars)
            minted = earlier(read_partials(s, minted_index, CODE_INDEX), batch_id)
            if minted is not None:
                used = used.unionByName(_lookup(candidates, minted, prefix_chars).select("code"))
            return used

        codes = mint.assign_codes(rows.select("id"), used_among, code_chars)
        minted_rows = mint.minted_rows(rows, codes, run_date)
        write_partial(minted_rows, f"{out}/campaign_outbox", batch_id)
        written = read_partials(s, f"{out}/campaign_outbox").where(F.col("batch") == batch_id)
        write_partial(links.codes_of(written).select("code", _prefix(prefix_chars).alias("prefix")),
                      minted_index, batch_id, ["prefix"])
        write_partial(rows.select("id"), f"{out}/staging_removed", batch_id)

    return _start(_source(spark, source, schema, max_files), checkpoint, handle, trigger)


def minted_result(spark: SparkSession, out: str) -> DataFrame:
    """All rows the mint stream appended to the outbox."""
    return read_partials(spark, f"{out}/campaign_outbox").drop("batch")


# ---- customer files ----------------------------------------------------------------------------

def run_ingest_stream(spark: SparkSession, landing: str, manifest: DataFrame, out: str, checkpoint: str,
                      campaign: ingest.Campaign, id_base: int = 1, trigger: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Take every new customer file once: accepted rows to ``out/campaign_staging``, rejected
    rows to ``out/quarantine``, then the file's manifest row to ``out/file_manifest``.

    Staging ids start at ``id_base`` (see ``ingest.next_id``) and continue after the ids of
    earlier batches. What earlier runs left is read once, at the start: from then on the query itself
    knows the names of the files that it took, as the file source does, and the next free id, so a
    micro-batch costs the same however many came before."""
    stream = customer_csv.stream_customer_files(spark, landing, "*.csv", max_files)
    staged, files = (read_partials(spark, f"{out}/{t}") for t in ("campaign_staging", "file_manifest"))
    loaded = manifest.select("filename") if files is None else manifest.select("filename").unionByName(files.select("filename"))
    loaded = write_version(ingest.loaded_names(loaded), run_dir(spark, "loaded-files"))
    next_id = id_base if staged is None else max(id_base, ingest.next_id(staged))
    names: set[str] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal next_id
        s = batch.sparkSession
        taken = ingest.taken_rows(customer_csv.with_line_numbers(batch, whole_files=True), loaded).persist()
        try:
            found = ingest.file_summary(taken).toArrow()  # one row per file
            if again := names.intersection(found["filename"].to_pylist()):
                found = found.filter(~pc.is_in(found["filename"], pa.array(again)))
            files = s.createDataFrame(found)
            rows = taken.where(~F.col("filename").isin(*again)) if again else taken
            ts = utc_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            accepted = ingest.with_staging_ids(ingest.accepted_rows(rows), next_id, files)
            write_partial(ingest.staging_rows(accepted, ts, campaign), f"{out}/campaign_staging", batch_id)
            write_partial(ingest.rejected_rows(rows), f"{out}/quarantine", batch_id)
            write_partial(ingest.manifest_rows(files, ts, landing), f"{out}/file_manifest", batch_id)
        finally:
            taken.unpersist()
        names.update(found["filename"].to_pylist())
        if lines := pc.sum(found["last_line"]).as_py():
            next_id += lines + 1

    return _start(stream, checkpoint, handle, trigger)


def ingested_result(spark: SparkSession, out: str) -> DataFrame:
    """All rows the intake stream staged."""
    parts = read_partials(spark, f"{out}/campaign_staging")
    if parts is None:
        raise RuntimeError("the intake stream has not committed any batch")
    return parts.drop("batch")



# How each partial folder of the stream jobs merges: keys and associative aggregates, or None
# for row outputs that are only gathered.
MERGES = {
    "click_partials": (["code"], lambda: [F.sum("clicks").alias("clicks"), F.max("newest").alias("newest")]),
    "daily_partials": (["code", "day"], lambda: [F.sum("clicks").alias("clicks")]),
    "feedback_partials": (["code"], lambda: [F.max("p").alias("p")]),
    "reply_partials": (["feedback_code"], lambda: [F.max("r").alias("r")]),
    "campaign_outbox": None,
    "staging_removed": None,
    "campaign_fact_added": None,
    "campaign_staging": None,
    "quarantine": None,
    "file_manifest": None,
    "click_rejects": None,
    "feedback_rejects": None,
    "late_clicks": None,
}


def compact_outputs(spark: SparkSession, out: str) -> dict[str, int]:
    """Compact every partial folder a stream job wrote under ``out`` (a maintenance step that
    keeps readers from listing one folder per micro-batch); returns the batch each covers."""
    done = {}
    for name, merge in MERGES.items():
        path = f"{out}/{name}"
        if not exists(spark, path):
            continue
        keys, aggs = (None, None) if merge is None else (merge[0], merge[1]())
        upto = compact(spark, path, keys, aggs)
        if upto is not None:
            done[name] = upto
    return done
