"""Minting, customer-file intake (CSV and table), sends, and the jobs that write versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.operators import mint
from linkfunnel.plans import campaign_jobs
from linkfunnel.sources.storage import write_once
from linkfunnel.sources.tables import table
from tests.conftest import data_root


def _existing(spark, codes):
    fb = [(i, c, f"v{i}") for i, c in enumerate(codes)]
    return spark.createDataFrame(fb, "id long, feedback_code string, video_code string")


def test_codes_unique_repeatable_and_avoid_taken(spark):
    ids = spark.range(0, 400).withColumnRenamed("id", "id")
    taken = mint.existing_codes(_existing(spark, ["00", "0a", "ff"]))
    # Two hex characters give 256 codes for 800 candidates: collisions in every round.
    with pytest.raises(RuntimeError):
        mint.assign_codes(ids, taken, code_chars=2, max_rounds=8)
    few = spark.range(0, 100)
    a = mint.assign_codes(few, taken, code_chars=2)
    rows = a.collect()
    codes = [r["code"] for r in rows]
    assert len(rows) == 200 and len(set(codes)) == 200
    assert not {"00", "0a", "ff", "v0", "v1", "v2"} & set(codes)
    assert all(len(c) == 2 for c in codes)
    again = {(r["id"], r["kind"], r["code"]) for r in mint.assign_codes(few, taken, code_chars=2).collect()}
    assert again == {(r["id"], r["kind"], r["code"]) for r in rows}


def test_permuted_codes_are_unique_and_step_aside_for_old_ones(spark):
    ids = spark.range(5_000_000_000, 5_000_050_000)
    none = spark.createDataFrame([], "code string")
    first = mint.permuted_codes(ids, none).cache()
    assert first.select("code").distinct().count() == first.count() == 100_000
    assert first.where("code rlike '^[0-9a-f]{10}$'").count() == 100_000
    # Old codes: 50 of these, the codes that three links would take next, and texts that are no codes.
    old = first.orderBy("id", "kind").limit(50).select("code")
    second = mint.permuted_codes(ids, old).cache()
    assert second.join(old, "code").count() == 0 and second.select("code").distinct().count() == 100_000
    assert second.exceptAll(first).count() == 50
    more = old.union(second.exceptAll(first).limit(3).select("code")).union(spark.createDataFrame([("",), ("FFFFFFFFFF",), (None,)], "code string"))
    assert mint.permuted_codes(ids, more).join(more, "code").count() == 0
    assert not mint.fits(1 << 36, 10) and mint.fits((1 << 36) - 1, 10)


def test_a_permutation_is_turned_back(spark):
    n = spark.range(0, 1 << 16)
    mixed = n.select("id", mint.permuted(F.col("id"), 16).alias("m"))
    assert mixed.select("m").distinct().where("m >= 0 and m < 65536").count() == 1 << 16
    assert mixed.where(mint.unpermuted(F.col("m"), 16) != F.col("id")).count() == 0


def test_mint_rows(spark):
    staging = spark.createDataFrame(
        [(1, "A B", None, "F1", "D1", "M", "adm", "u", "f.csv", "https://fb/", "https://vd/", "2024-12-01", "10:00:00")],
        "id long, cust_name string, mobile string, frame_no string, dealer_code string, model_name string, "
        "admin_id string, user_id string, filename string, feedback_url string, video_url string, "
        "create_date string, create_time string",
    )
    empty = _existing(spark, []).where("false")
    row = mint.mint(staging, empty, empty, "2024-12-18").collect()[0]
    assert row["mobile"] == "" and row["status"] == "1" and row["cdate"] == "2024-12-18"
    assert len(row["feedback_code"]) == 10 and int(row["feedback_code"], 16) >= 0
    assert row["feedback_short_url"] == "https://s.example.net/" + row["feedback_code"]
    assert row["video_url"] == "https://vd/" + row["video_code"]


def test_mint_job_moves_rows(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = f"{scratch}/mint"
    added = campaign_jobs.mint_short_links(spark, folder, out=out)
    staging = table(spark, folder, "campaign_staging")
    assert added.count() == staging.count()
    assert spark.read.parquet(f"{out}/campaign_staging").count() == 0
    used = mint.existing_codes(table(spark, folder, "campaign_outbox"), table(spark, folder, "campaign_fact"))
    minted = added.select(F.col("feedback_code").alias("code")).unionByName(added.select(F.col("video_code").alias("code")))
    assert minted.distinct().count() == 2 * staging.count()
    assert minted.join(used, "code").count() == 0


# Made-up customer rows: tabs, a trailing line break, quotes, a blank last name, all-blank rows.
CSV_TEXT = (
    '"Customer First name","Customer Last name","Customer mobile number","Frame No","Dealer_Code","MODEL_NAME"\n'
    '"Asha","Rao","9876543210","FRAME0000000000A1","DLR00001","Model ""X"" 110"\n'
    '"Ben","",,"FRAME0000000000A2","DLR00002","Model Y"\n'
    '"Cai","Li"," 8765432109\t","FRAME0000000000A3",,"Model Z"\n'
    '"Dev","Sen","7654321098\n","FRAME0000000000A4","DLR00004","Model, W"\n'
    ',,,,,\n'
    '"","","","","",""\n'
)


def test_repeated_runs_double_and_lose_nothing(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    for job, outputs in ((campaign_jobs.customer_file_ingest, ("campaign_staging", "quarantine", "file_manifest")),
                         (campaign_jobs.mint_short_links, ("campaign_outbox", "campaign_staging")),
                         (campaign_jobs.record_send_results, ("campaign_fact_added", "campaign_outbox", "send_rejects"))):
        out = f"{scratch}/{job.__name__}"
        first = sorted(map(str, job(spark, folder, out=out).collect()))
        counts = [spark.read.parquet(f"{out}/{name}").count() for name in outputs]
        assert sorted(map(str, job(spark, folder, out=out).collect())) == first
        assert [spark.read.parquet(f"{out}/{name}").count() for name in outputs] == counts


def test_a_write_that_stopped_halfway_is_not_read(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/t")
    os.remove(f"{scratch}/t/_SUCCESS")
    assert write_once(spark.range(3), f"{scratch}/t").count() == 3
    assert write_once(spark.range(9), f"{scratch}/t").count() == 3


def test_tables_are_read_as_they_are_now(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/dealer_dim.parquet")
    assert table(spark, scratch, "dealer_dim").count() == 5
    spark.range(7).write.mode("append").parquet(f"{scratch}/dealer_dim.parquet")
    assert table(spark, scratch, "dealer_dim").count() == 12


def test_send_job_moves_answered_rows(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    out = f"{scratch}/send"
    sent = campaign_jobs.record_send_results(spark, folder, out=out)
    outbox = table(spark, folder, "campaign_outbox")
    left = spark.read.parquet(f"{out}/campaign_outbox")
    assert left.count() + sent.count() == outbox.count()
    added = spark.read.parquet(f"{out}/campaign_fact_added")
    assert added.columns == table(spark, folder, "campaign_fact").columns
    assert added.where("feedback_count = 0 AND video_count = 0").count() == sent.count()
    assert spark.read.parquet(f"{out}/send_rejects").count() > 0
