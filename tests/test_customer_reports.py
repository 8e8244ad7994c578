"""Pages, timelines and edits for one user, one customer or one table of edits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkfunnel.operators.numbering import numbered
from linkfunnel.plans.admin import edit_users
from linkfunnel.plans.customer_history import customer_by_link, customer_timeline
from linkfunnel.plans.territory_reports import open_page, zone_drill_pages
from linkfunnel.sources.tables import table
from tests.conftest import data_root
from tests.helpers import rows_of

FOLDER = os.path.join(data_root(), "odd")


def test_one_page_equals_its_rows_and_a_user_sees_own_zones(spark):
    pages = zone_drill_pages(spark, FOLDER)
    largest = max(pages.collect(), key=lambda r: r.total_rows)
    page = open_page(pages, largest.zone, largest.total_pages)
    assert [r.row_no for r in page.collect()] == list(range(10 * largest.total_pages - 9, largest.total_rows + 1))

    grants = spark.createDataFrame([(1, "A", f"{largest.zone}, nowhere"), (2, "B", "nowhere")], "change_id long, user_id string, location string")
    grants = table(spark, FOLDER, "user_territory").limit(0).unionByName(grants, allowMissingColumns=True)
    with pytest.MonkeyPatch.context() as patch:
        from linkfunnel.plans import territory_reports
        patch.setattr(territory_reports, "table", lambda s, f, name: grants if name == "user_territory" else table(s, f, name))
        own = zone_drill_pages(spark, FOLDER, user_id="A")
        assert rows_of(own) == rows_of(pages.where(pages.zone == largest.zone))
        assert zone_drill_pages(spark, FOLDER, user_id="B").count() == 0
    with pytest.raises(ValueError, match="unknown metric"):
        zone_drill_pages(spark, FOLDER, metric="anything")


def test_one_link_gives_one_customer_and_the_card(spark):
    answered = customer_timeline(spark, FOLDER).where("event = 'answer'").first().id
    row = table(spark, FOLDER, "campaign_fact").where(f"id = {answered}").first()
    own = customer_timeline(spark, FOLDER, row.video_code)
    assert rows_of(own) == rows_of(customer_timeline(spark, FOLDER).where(f"id = {answered}"))
    card = customer_by_link(spark, FOLDER, row.feedback_code).collect()
    assert [(c.id, c.cust_name, c.mobile) for c in card] == [(row.id, row.cust_name, row.mobile)]
    waiting = table(spark, FOLDER, "campaign_fact").where("feedback_date is null").first()
    assert customer_by_link(spark, FOLDER, waiting.video_code).count() == 1


def test_edits_are_a_table_of_their_own(spark, scratch):
    # Users and edits made up for the test.
    users = spark.createDataFrame([("a", 1, "A", None, "1", "d", "e", "1"), ("b", 2, "B", "b@x", "2", "d", "e", "2")],
                                  "user_id string, id long, name string, email_id string, mobile string, department string, emp_code string, status string")
    edits = spark.createDataFrame([(5, "a", "A2", "a@x", "3", " ", "f"), (6, "a", "A3", "", "3", "d", "f"), (7, "z", "Z", "z@x", "3", "d", "f")],
                                  "edit_id long, user_id string, name string, email_id string, mobile string, department string, emp_code string")
    edited = {r.user_id: r for r in edit_users(users, edits, f"{scratch}/run").collect()}
    assert (edited["a"].name, edited["a"].department, edited["a"].status, edited["a"].applied, edited["a"].refused) == ("A2", " ", "1", 1, 1)
    assert (edited["b"].name, edited["b"].applied) == ("B", 0)
    assert table(spark, f"{scratch}/run", "app_users").columns == users.columns
    rejects = {r.edit_id: r.reason for r in spark.read.parquet(f"{scratch}/run/edit_rejects").collect()}
    assert rejects == {6: "incomplete", 7: "unknown user"}


def test_numbers_run_on_over_ranges(spark, scratch):
    rows = spark.range(5000).selectExpr("id % 2 * (id % 7) AS g", "id * 7919 % 5003 AS k").repartition(5)
    found = numbered(rows, "g", [F.col("k")], "n", f"{scratch}/ranges").orderBy("g", "k").collect()
    last = {}
    for r in found:
        assert r.n == last.get(r.g, 0) + 1
        last[r.g] = r.n
