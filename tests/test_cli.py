"""The command-line entry point runs a job by name with key=value parameters."""

from __future__ import annotations

import os

import pytest

from linkfunnel.__main__ import jobs, main
from tests.conftest import data_root


def test_cli_writes_a_job_result(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = f"{scratch}/rollup"
    main(["region_rollup_range", folder, "date_from=2024-12-01", "date_to=2024-12-18", "--write", out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["region", "dealer_count"] and written.count() > 0


def test_cli_knows_every_job():
    names = set(jobs())
    assert {"region_rollup_range", "click_upsert", "customer_file_ingest", "adhoc_sql", "dealer_funnel"} <= names
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
