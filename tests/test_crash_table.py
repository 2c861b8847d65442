"""The stored crash table: facts of built rows, and reports that read it without moving it."""

from __future__ import annotations

from roadstats.operators import groups
from roadstats.plans import crash_table as T
from roadstats.plans import reports as R
from tests.conftest import canon
from tests.rows import charges, persons, units


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_of_built_rows(spark):
    u = units(spark, {"CRASH_ID": "1", "UNIT_NBR": "1", "VEH_HNR_FL": "Y"}, {"CRASH_ID": "1", "UNIT_NBR": "1", "VEH_BODY_STYL_ID": "Police Motorcycle"},
              {"CRASH_ID": "1", "UNIT_NBR": "2", "VEH_HNR_FL": "y"}, {"CRASH_ID": "2", "VEH_BODY_STYL_ID": "PICKUP"}, {"UNIT_NBR": "1", "VEH_HNR_FL": "Y"})
    p = persons(spark, {"CRASH_ID": "1", "PRSN_GNDR_ID": "FEMALE "}, {"CRASH_ID": "3", "PRSN_GNDR_ID": "FEMALE", "PRSN_INJRY_SEV_ID": "KILLED"},
                {"CRASH_ID": "3", "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC.", "PRSN_ALC_RSLT_ID": "POSITIVE"}, {"PRSN_GNDR_ID": "FEMALE"})
    c = charges(spark, {"CRASH_ID": "3", "CHARGE": "UNSAFE SPEED"}, {"CRASH_ID": "2", "CHARGE": "speeding"}, {"CRASH_ID": "9", "CHARGE": "SPEEDING"})
    got = T.crash_facts(p, u, c)
    assert got.columns == ["CRASH_ID", "VEHICLES", *T.FLAGS]
    no = [False] * 7
    assert canon(got.collect()) == canon([("1", 2, True, True, *no[2:]), ("2", 0, *no), ("3", 0, False, False, True, True, True, False, True)])


def test_reports_read_the_stored_table_in_place(spark, odd, scratch_dir):
    u, p, c = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("units", "primary_person", "charges"))
    path = f"{scratch_dir}/crash-facts"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = T.store_crash_facts(T.crash_facts(p, u, c), path, "facts_of_odd", buckets=8)
        spark.sql("DROP TABLE facts_of_odd")
        facts = T.open_crash_facts(spark, path, 8, "facts_of_odd")
        assert T.licensed_hit_and_run_count(facts).collect() == R.licensed_hit_and_run_count(u, p).collect()
        state = T.top_state_without_females(p, facts)
        assert state.collect() == R.top_state_without_females(p).collect()
        final = plan(state).split("== Initial Plan ==")[0]
        # Persons are grouped by crash and state, dealt out by crash, and grouped by state; the stored side stays in place.
        assert "SortMergeJoin" in final and "SelectedBucketsCount: 8 out of 8" in final
        assert final.count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_vehicles_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_AT_ONCE", 10)
    u = units(spark, *[{"CRASH_ID": str(i), "UNIT_NBR": "1"} for i in range(45)])
    facts = T.crash_facts(persons(spark), u, charges(spark))
    assert "UNIT_NBR#" in plan(facts) and ", 5), REPARTITION_BY_NUM" in plan(facts)
    assert facts.where("VEHICLES = 1").count() == 45
