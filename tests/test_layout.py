"""A fact partitioned by send month gives the same reports and prunes cohort reads."""

from __future__ import annotations

import os

import pytest

from linkfunnel.functions.dates import present_date
from linkfunnel.plans import reports
from linkfunnel.sources import layout
from linkfunnel.sources.tables import CAMPAIGN_TABLES, table
from tests.conftest import data_root
from tests.helpers import rows_of

PRUNED = ["user_region_cohort", "user_zone_cohort", "admin_zone_drilldown", "user_region_drilldown"]


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    src = os.path.join(data_root(), "odd")
    folder = str(tmp_path_factory.mktemp("partitioned"))
    for name in CAMPAIGN_TABLES:
        df = table(spark, src, name)
        if name == "campaign_fact":
            layout.write_fact(df, f"{folder}/{name}.parquet")
        else:
            df.write.parquet(f"{folder}/{name}.parquet")
    return src, folder


@pytest.mark.parametrize("name", PRUNED + ["region_rollup_range", "admin_dashboard"])
def test_same_results_on_partitioned_fact(spark, partitioned, name):
    src, folder = partitioned
    job = getattr(reports, name)
    assert rows_of(job(spark, folder)) == rows_of(job(spark, src))


@pytest.mark.parametrize("name", PRUNED)
def test_cohort_reports_prune_months(spark, partitioned, name):
    _, folder = partitioned
    df = getattr(reports, name)(spark, folder)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [line for line in formatted.splitlines() if line.startswith("PartitionFilters") and "send_month" in line]
    assert scans, formatted


def test_rows_without_send_date_keep_their_folder(spark, partitioned):
    src, folder = partitioned
    fact = table(spark, folder, "campaign_fact")
    flat = table(spark, src, "campaign_fact")
    assert fact.count() == flat.count()
    assert fact.where("send_month IS NULL").count() == flat.where(present_date("cdate").isNull()).count()


def test_cluster_sizing():
    from linkfunnel.session import cluster_conf

    conf = cluster_conf(100 * (1 << 40), cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 4 * 1024
    small = cluster_conf(1 << 20, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
