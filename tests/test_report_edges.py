"""Edge cases of the reports and their vehicle-level variants on small hand-built tables."""

from __future__ import annotations

from roadstats.plans import reports as R
from tests.rows import charges, damages, persons, table, units


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_male_fatalities_are_per_row_not_per_crash(spark):
    p = persons(spark, *[{"CRASH_ID": "1", "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"}] * 3)
    assert one(R.male_fatality_count(p)) == 0


def test_male_fatalities_parse_text_leniently(spark):
    counts = ["10", "3.0", "2.5", "2", "NA", None, " 3 ", "", "UNKNOWN", "1e3"]
    p = persons(spark, *[{"CRASH_ID": "1", "PRSN_GNDR_ID": "MALE", "DEATH_CNT": c} for c in counts],
                {"CRASH_ID": "1", "PRSN_GNDR_ID": "Male", "DEATH_CNT": "9"},
                {"CRASH_ID": None, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "4"})
    # 10, 3.0 and ' 3 ' count, as does the row without a crash; 'Male' does not.
    assert one(R.male_fatality_count(p)) == 4


def test_male_fatalities_empty_input(spark):
    assert one(R.male_fatality_count(persons(spark))) == 0


def test_two_wheelers_match_any_case(spark):
    u = units(spark, *[{"CRASH_ID": "1", "VEH_BODY_STYL_ID": s} for s in ["Motorcycle", "POLICE MOTORCYCLE", "VAN", None]])
    assert one(R.two_wheeler_count(u)) == 2


def test_fatal_airbag_makes_credit_every_unit_and_skip_sentinels(spark):
    p = persons(
        spark,
        {"CRASH_ID": "1", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": "1", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": "2", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"},
        {"CRASH_ID": "2", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "Not Deployed"},
    )
    u = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "Z"}, {"CRASH_ID": "1", "VEH_MAKE_ID": "NA"},
              {"CRASH_ID": "1", "VEH_MAKE_ID": None}, {"CRASH_ID": "2", "VEH_MAKE_ID": "B"})
    ranked = [tuple(r) for r in R.top_makes_fatal_no_airbag_ranked(u, p).collect()]
    assert ranked == [("Z", 2), ("B", 1)]
    assert [r[0] for r in R.top_makes_fatal_no_airbag(u, p).collect()] == ["Z", "B"]


def test_top_k_ties_go_to_smaller_key_and_null_loses(spark):
    rows = []
    for make in ["M6", "M5", "M4", "M3", "M2", "M1", None]:
        rows.append({"CRASH_ID": "1", "VEH_MAKE_ID": make})
    u = units(spark, *rows)
    p = persons(spark, {"CRASH_ID": "1", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"})
    assert [r[0] for r in R.top_makes_fatal_no_airbag(u, p).collect()] == ["M1", "M2", "M3", "M4", "M5"]


def test_hit_and_run_counts_crashes_once(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_HNR_FL": "Y"}, {"CRASH_ID": "1", "VEH_HNR_FL": "Y"},
              {"CRASH_ID": "2", "VEH_HNR_FL": "y"}, {"CRASH_ID": "3", "VEH_HNR_FL": "Y"})
    p = persons(spark, {"CRASH_ID": "1", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
                {"CRASH_ID": "1", "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC."},
                {"CRASH_ID": "2", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
                {"CRASH_ID": "3", "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC"})
    assert one(R.licensed_hit_and_run_count(u, p)) == 1


def test_state_without_females_counts_unknown_genders(spark):
    p = persons(spark, {"CRASH_ID": "1", "PRSN_GNDR_ID": "UNKNOWN", "DRVR_LIC_STATE_ID": "S"},
                {"CRASH_ID": "1", "PRSN_GNDR_ID": None, "DRVR_LIC_STATE_ID": "S"})
    assert [tuple(r) for r in R.top_state_without_females(p).collect()] == [("S", 2)]


def test_state_without_females_empty_when_every_crash_has_one(spark):
    p = persons(spark, {"CRASH_ID": "1", "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "S"},
                {"CRASH_ID": "1", "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "S"},
                {"CRASH_ID": None, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "T"})
    assert R.top_state_without_females(p).collect() == []


def test_state_without_females_trailing_space_does_not_disqualify(spark):
    p = persons(spark, {"CRASH_ID": "1", "PRSN_GNDR_ID": "FEMALE ", "DRVR_LIC_STATE_ID": None},
                {"CRASH_ID": "2", "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "A"})
    # NULL and 'A' tie at one row each; the value wins over NULL.
    assert [tuple(r) for r in R.top_state_without_females(p).collect()] == [("A", 1)]


def test_casualties_skip_unusable_rows_without_zero_fill(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "5", "DEATH_CNT": None},
              {"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "1.0", "DEATH_CNT": " 2 "},
              {"CRASH_ID": "1", "VEH_MAKE_ID": "B", "TOT_INJRY_CNT": "x", "DEATH_CNT": "1"},
              {"CRASH_ID": "1", "VEH_MAKE_ID": "NA", "TOT_INJRY_CNT": "9", "DEATH_CNT": "9"})
    totals = {r[0]: r[1] for r in R.casualty_totals(u).collect()}
    assert totals == {"A": 3, "B": None}


def test_casualty_slice_is_empty_with_two_makes(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "1", "DEATH_CNT": "0"},
              {"CRASH_ID": "1", "VEH_MAKE_ID": "B", "TOT_INJRY_CNT": "1", "DEATH_CNT": "0"})
    assert R.makes_by_casualties(u).collect() == []


def test_casualty_slice_places_null_totals_last(spark):
    rows = [{"CRASH_ID": "1", "VEH_MAKE_ID": m, "TOT_INJRY_CNT": n, "DEATH_CNT": "0"}
            for m, n in [("A", "9"), ("B", "8"), ("C", "NA"), ("D", "7"), ("E", "7")]]
    got = [tuple(r) for r in R.makes_by_casualties(units(spark, *rows)).collect()]
    assert got == [("D", 7), ("E", 7), ("C", None)]


def test_casualty_total_exceeds_32_bits(spark):
    u = units(spark, *[{"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "2000000000", "DEATH_CNT": "0"}] * 3)
    assert R.casualty_totals(u).collect()[0][1] == 6_000_000_000


def test_ethnicity_ties_are_kept(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_BODY_STYL_ID": "VAN"}, {"CRASH_ID": "2", "VEH_BODY_STYL_ID": None})
    p = persons(spark, {"CRASH_ID": "1", "PRSN_ETHNICITY_ID": "E1"}, {"CRASH_ID": "1", "PRSN_ETHNICITY_ID": "E2"},
                {"CRASH_ID": "2", "PRSN_ETHNICITY_ID": None})
    got = sorted((tuple(r) for r in R.top_ethnicity_per_body_style(u, p).collect()), key=repr)
    assert got == sorted([("VAN", "E1"), ("VAN", "E2"), (None, None)], key=repr)


def test_alcohol_zips_count_each_car(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR"},
              {"CRASH_ID": "1", "VEH_BODY_STYL_ID": "SPORT UTILITY VEHICLE"})
    p = persons(spark, {"CRASH_ID": "1", "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "01234"},
                {"CRASH_ID": "1", "PRSN_ALC_RSLT_ID": "POSITIVE", "DRVR_ZIP": "09999"})
    assert [tuple(r) for r in R.top_zips_alcohol(u, p).collect()] == [("01234", 2)]


def test_alcohol_zips_police_truck_is_not_a_car(spark):
    u = units(spark, {"CRASH_ID": "1", "VEH_BODY_STYL_ID": "POLICE CAR/TRUCK"})
    p = persons(spark, {"CRASH_ID": "1", "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "01234"})
    assert R.top_zips_alcohol(u, p).collect() == []


def test_severe_insured_crashes(spark):
    insured = {"FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY"}
    u = units(spark,
              {"CRASH_ID": "1", "VEH_DMAG_SCL_1_ID": None, "VEH_DMAG_SCL_2_ID": "DAMAGED 10", **insured},
              {"CRASH_ID": "2", "VEH_DMAG_SCL_1_ID": None, "VEH_DMAG_SCL_2_ID": "DAMAGED 10", **insured},
              {"CRASH_ID": "3", "VEH_DMAG_SCL_1_ID": "UNKNOWN", "VEH_DMAG_SCL_2_ID": "UNKNOWN", **insured},
              {"CRASH_ID": "4", "VEH_DMAG_SCL_1_ID": "LEVEL 5 - 2ND AXLE", "FIN_RESP_TYPE_ID": "insurance binder"},
              {"CRASH_ID": "5", "VEH_DMAG_SCL_1_ID": "DAMAGED 4", "VEH_DMAG_SCL_2_ID": "damaged 6", **insured})
    d = damages(spark, {"CRASH_ID": "1", "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": "1", "DAMAGED_PROPERTY": "FENCE"},
                {"CRASH_ID": "3", "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": "4", "DAMAGED_PROPERTY": "NONE"},
                {"CRASH_ID": "5", "DAMAGED_PROPERTY": "NONE "})
    # Crash 2 has no damages row, 3 has no digits, 4 is not insured in upper case, 5's note is 'NONE '.
    # Crash 5's scale 2 'damaged 6' has digits 6 > 4, but its damages note does not match.
    assert [r[0] for r in R.insured_severe_no_property_damage(d, u).collect()] == ["1"]


def test_speeding_triples_multiply(spark):
    c = charges(spark, {"CRASH_ID": "1", "CHARGE": "SPEEDING"}, {"CRASH_ID": "1", "CHARGE": "UNSAFE SPEED"})
    p = persons(spark, *[{"CRASH_ID": "1", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE", "DRVR_LIC_STATE_ID": "TX"}] * 2)
    u = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "BLK"})
    assert [tuple(r) for r in R.top_makes_speeding(c, p, u).collect()] == [("FORD", 4)]


def test_null_state_takes_a_top_slot_but_matches_nothing(spark):
    p_rows = [{"CRASH_ID": "1", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE", "DRVR_LIC_STATE_ID": None}] * 30
    for i in range(25):
        p_rows += [{"CRASH_ID": "1", "DRVR_LIC_TYPE_ID": "DRIVER LICENSE", "DRVR_LIC_STATE_ID": f"S{i:02d}"}] * (2 + (i < 24))
    p = persons(spark, *p_rows)
    top = [r[0] for r in R.top_states_by_persons(p).collect()]
    assert top[0] is None and len(top) == 25 and "S24" not in top
    c = charges(spark, {"CRASH_ID": "1", "CHARGE": "SPEEDING"})
    u = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "BLK"})
    # 24 listed states with 3 licensed persons each: 72 triples.
    assert [tuple(r) for r in R.top_makes_speeding(c, p, u).collect()] == [("FORD", 72)]


def test_casualty_totals_are_exact_in_any_order(spark):
    from roadstats.plans import reports

    for counts in (("0.1", "0.7", "0.2"), ("0.7", "0.2", "0.1")):
        rows = units(spark, *[{"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": c, "DEATH_CNT": "0"} for c in counts])
        assert [tuple(r) for r in reports.casualty_totals(rows).collect()] == [("A", 1)]


def test_a_count_beyond_any_range_does_not_stop_the_report(spark):
    from roadstats.plans import reports

    rows = units(spark, {"CRASH_ID": "1", "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "9" * 24, "DEATH_CNT": "0"},
                 {"CRASH_ID": "1", "VEH_MAKE_ID": "B", "TOT_INJRY_CNT": "2", "DEATH_CNT": "1"})
    assert sorted(map(tuple, reports.casualty_totals(rows).collect())) == [("A", None), ("B", 3)]
