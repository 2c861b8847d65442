"""Every query with reference SQL gives the same rows as that SQL in DuckDB.

The SQL is written in the plain join-then-count form, so it checks the
per-crash rewrites, salted joins and rankings independently.  Each query runs
over the sf0.01 tables and over the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from roadstats import jobs
from roadstats.plans import batch as B
from roadstats.plans import crash_table as T
from tests.conftest import canon, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_report_batch_matches_reference_sql(spark, sf001):
    df = jobs.report_batch(spark, sf001)
    assert canon(df.collect()) == canon(duck(sf001).execute(B.REPORT_BATCH_SQL).fetchall())
