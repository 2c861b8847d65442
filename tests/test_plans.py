"""Physical plans stay JVM-side, never pair rows blindly, and read only what they need."""

from __future__ import annotations

import pytest

from roadstats import jobs
from roadstats.plans.batch import REPORTS, build_report
from roadstats.tables import INPUT_TABLES, open_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n", sorted(REPORTS))
def test_report_plans_have_no_python_or_cartesian_steps(spark, sf0001, n):
    tables = open_tables(spark, sf0001, INPUT_TABLES)
    text = plan_text(build_report(n, tables))
    for op in FORBIDDEN:
        assert op not in text, f"report {n} plans {op}"


@pytest.mark.parametrize("job", [jobs.join_using, jobs.join_on_expression, jobs.join_three_way,
                                 jobs.pair_count_by_key, jobs.groups_without, jobs.crash_row_counts,
                                 jobs.hit_and_run_vehicles_licensed_driver, jobs.top_makes_driver_killed_no_airbag,
                                 jobs.top_states_by_speeding_charges, jobs.hit_and_run_by_licence_condition,
                                 jobs.code_variant_misses, jobs.repeated_rows, jobs.crash_fanout_profile,
                                 jobs.approx_distinct_crashes_by_state, jobs.licensed_hit_and_run_count_approx],
                         ids=lambda j: j.__name__)
def test_crash_join_plans_have_no_python_or_cartesian_steps(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf0001):
    text = plan_text(jobs.filter_equal(spark, sf0001))
    assert "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID), EqualTo(PRSN_INJRY_SEV_ID,KILLED)]" in text
    text = plan_text(build_report(2, open_tables(spark, sf0001, ["units"])))
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in text


def test_top_lists_are_broadcast_only_after_a_limit(spark, sf0001):
    tables = open_tables(spark, sf0001, INPUT_TABLES)
    text = plan_text(build_report(10, tables))
    assert "BroadcastExchange" in text
    # Every broadcast top list is cut by a top-k first (25 states, 10 colours).
    assert text.count("TakeOrderedAndProject") >= 3
