"""Each report job equals its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from linkfunnel.plans import (
    admin, audits, campaign_jobs, clicks, customer_history, log_runs, reports, territory_reports)
from linkfunnel.plans.expected_sql import expected_sql
from tests.conftest import data_root, duck_over
from tests.helpers import duck_rows, rows_of

MODULES = (reports, clicks, campaign_jobs, admin, audits, customer_history, territory_reports, log_runs)
TEXTS = expected_sql()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    return None


NAMES = sorted(n for n in TEXTS if job(n) is not None)
SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {s: duck_over(os.path.join(data_root(), s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, ducks, name, scale):
    folder = os.path.join(data_root(), scale)
    df = job(name)(spark, folder)
    cols, expected = duck_rows(ducks[scale], TEXTS[name])
    assert df.columns == cols
    assert rows_of(df) == expected
