"""Text parsing gives the same answers whether ANSI mode is on or off."""

from __future__ import annotations

import pytest

from roadstats import jobs
from tests.conftest import canon

TEXT_NUMBER_JOBS = [
    jobs.male_fatality_count,
    jobs.makes_by_casualties_3_to_5,
    jobs.insured_severe_no_property_damage,
    jobs.filter_numeric_text,
    jobs.filter_range,
    jobs.add_numeric_text,
    jobs.parse_count_text,
    jobs.group_sum,
    jobs.cast_integer,
]


@pytest.mark.parametrize("job", TEXT_NUMBER_JOBS, ids=lambda j: j.__name__)
def test_same_result_with_ansi_on_and_off(spark, odd, job):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = canon(job(spark, odd).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = canon(job(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert strict == lenient
