"""Stream jobs equal their batch jobs for any split into files, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkfunnel.operators import changes, links
from linkfunnel.sources.tables import table
from linkfunnel.streaming import jobs
from tests.conftest import data_root
from tests.helpers import rows_of

FOLDER = os.path.join(data_root(), "odd")


def land(df, order, parts, source, start=0):
    """Write ``df`` in ``parts`` ordered slices under ``source`` (one sub-folder per slice)."""
    tagged = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        tagged.where(F.col("_n") == i).drop("_n").write.parquet(f"{source}/part-{start + i:04d}")


def run_twice(df, order, start_query, scratch, parts=4):
    """Land the first half, run, land the rest, restart from the same checkpoint."""
    source, checkpoint = f"{scratch}/source", f"{scratch}/checkpoint"
    first = df.withColumn("_n", F.ntile(2).over(Window.orderBy(*order)))
    land(first.where("_n = 1").drop("_n"), order, parts // 2, source)
    start_query(source, checkpoint).awaitTermination()
    start_query(source, checkpoint).awaitTermination()   # nothing new: adds nothing
    land(first.where("_n = 2").drop("_n"), order, parts // 2, source, start=parts)
    start_query(source, checkpoint).awaitTermination()


@pytest.mark.parametrize("parts", [2, 6])
def test_click_counters_stream_equals_batch(spark, scratch, parts):
    clicks = table(spark, FOLDER, "click_log")
    fact, ranges = table(spark, FOLDER, "campaign_fact"), table(spark, FOLDER, "ip_ranges")
    out = f"{scratch}/out"
    run_twice(clicks, ["received_at", "event_id"],
              lambda s, c: jobs.run_click_counters(spark, s, clicks.schema, fact, out, c, max_files=1), scratch, parts)
    streamed = jobs.counters_result(spark, out, fact, ranges).select(*changes.CLICK_COLUMNS)
    batch = changes.fold_clicks(fact, changes.click_changes(clicks, ranges)).select(*changes.CLICK_COLUMNS)
    assert rows_of(streamed) == rows_of(batch)
    rejects = spark.read.parquet(f"{out}/click_rejects")
    assert rejects.count() == links.unmatched_clicks(clicks, fact).count()


def test_click_dedup_and_daily_stream(spark, scratch):
    clicks, fact = table(spark, FOLDER, "click_log"), table(spark, FOLDER, "campaign_fact")
    out = f"{scratch}/out"
    run_twice(clicks, ["received_at", "event_id"],
              lambda s, c: jobs.run_daily_clicks(spark, s, clicks.schema, out, c, max_files=1), scratch)
    assert rows_of(jobs.daily_result(spark, out, fact)) == rows_of(links.daily_clicks(clicks, fact))
    late = spark.read.parquet(f"{out}/late_clicks")
    assert late.select("event_id").distinct().count() == late.count()


def test_clicks_out_of_order_count_once(spark, scratch):
    # Made-up events that arrive days apart in any order, some delivered again much later.
    day = lambda k: dt.datetime(2024, 5, 1 + k * 7 % 20, 12)
    events = [(k, day(k), day(k), f"https://s.example.net/{k:010x}", None) for k in range(40)]
    schema = "event_id long, ts timestamp_ntz, received_at timestamp_ntz, url string, ip string"
    out, source = f"{scratch}/out", f"{scratch}/source"
    for n, rows in enumerate((events[20:], events[:20] + events[25:30], events[5:8])):
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{source}/part-{n}")
        jobs.run_click_dedup(spark, source, spark.createDataFrame(rows, schema).schema, out, f"{scratch}/checkpoint",
                             max_files=3).awaitTermination()
    assert sorted(r.event_id for r in jobs.distinct_clicks(spark, out).collect()) == list(range(40))


def test_minting_with_few_and_only_digit_codes(spark, scratch):
    staging = table(spark, FOLDER, "campaign_staging").limit(3)
    outbox, fact = table(spark, FOLDER, "campaign_outbox"), table(spark, FOLDER, "campaign_fact")
    digits = fact.limit(1).withColumn("feedback_code", F.lit("0123456789")).withColumn("video_code", F.lit("1123456789"))
    staging.write.parquet(f"{scratch}/source/part-0")
    for name, known in (("empty", fact.limit(0)), ("digits", digits)):
        out = f"{scratch}/{name}"
        jobs.run_mint_stream(spark, f"{scratch}/source", staging.schema, outbox.limit(0), known, out, f"{out}-checkpoint",
                             "2024-12-18").awaitTermination()
        assert jobs.minted_result(spark, out).count() == 3


def test_feedback_stream_equals_batch(spark, scratch):
    posts, fact = table(spark, FOLDER, "feedback_log"), table(spark, FOLDER, "campaign_fact")
    out = f"{scratch}/out"
    run_twice(posts, ["event_id"],
              lambda s, c: jobs.run_feedback_stream(spark, s, posts.schema, fact, out, c, max_files=1), scratch)
    batch = changes.fold_feedback(fact, changes.newest_post_per_code(posts))
    assert rows_of(jobs.feedback_result(spark, out, fact)) == rows_of(batch)


def test_mint_stream_mints_each_row_once(spark, scratch):
    staging = table(spark, FOLDER, "campaign_staging")
    outbox, fact = table(spark, FOLDER, "campaign_outbox"), table(spark, FOLDER, "campaign_fact")
    out = f"{scratch}/out"
    run_twice(staging, ["id"], lambda s, c: jobs.run_mint_stream(
        spark, s, staging.schema, outbox, fact, out, c, "2024-12-18", max_files=1), scratch)
    minted = jobs.minted_result(spark, out)
    assert minted.count() == staging.count() == minted.select("id").distinct().count()
    codes = links.codes_of(minted)
    assert codes.distinct().count() == 2 * staging.count()
    assert codes.join(links.codes_of(outbox).unionByName(links.codes_of(fact)), "code").count() == 0


def test_compacted_row_outputs_read_the_same(spark, scratch):
    staging = table(spark, FOLDER, "campaign_staging")
    outbox, fact = table(spark, FOLDER, "campaign_outbox"), table(spark, FOLDER, "campaign_fact")
    out = f"{scratch}/out"
    run_twice(staging, ["id"], lambda s, c: jobs.run_mint_stream(
        spark, s, staging.schema, outbox, fact, out, c, "2024-12-18", max_files=1), scratch)
    before = rows_of(jobs.minted_result(spark, out))
    covered = jobs.compact_outputs(spark, out)
    assert covered["campaign_outbox"] >= 1
    assert rows_of(jobs.minted_result(spark, out)) == before
