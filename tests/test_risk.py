"""Risk factors against a direct fit, and combinations of circumstances against a plain search."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest

from roadstats.plans import risk as K
from roadstats.sources import text_schema
from roadstats.tables import CHARGES, FACTORS, PERSONS, UNITS, open_tables
from tests.rows import charges, persons, table, units

FACTOR_COLUMNS = ["CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"]


def test_age_decades(spark):
    ages = {"34": "30", "7": "0", "0": "0", "007": "0", "119": "110", "120": None, "999": None, "1000": None, "": None, " 34": None,
            "34\n": None, "NA": None, None: None}
    rows = spark.createDataFrame([(a,) for a in ages], text_schema(["PRSN_AGE"]))
    assert {r.PRSN_AGE: r.decade for r in rows.select("PRSN_AGE", K.age_decade().alias("decade")).collect()} == ages


def test_one_factor_has_the_weight_that_solves_its_equation(spark):
    rows = [{"PRSN_NBR": str(i), "PRSN_GNDR_ID": "MALE" if i < 60 else None, "PRSN_INJRY_SEV_ID": "KILLED" if i % 10 == 0 or i > 90 else "NOT INJURED"}
            for i in range(100)]
    unknown = [{"PRSN_GNDR_ID": "FEMALE", "PRSN_INJRY_SEV_ID": s} for s in ("NA", "UNKNOWN", None)]
    got = {(r.FACTOR, r.VALUE): r for r in K.fatality_risk_factors(persons(spark, *rows, *rows[:30], *unknown)).collect()}
    assert set(got) == {("PRSN_GNDR_ID", "MALE"), *((f, None) for f in K.RISK_FACTORS)}
    assert got["PRSN_GNDR_ID", "MALE"].ODDS_RATIO == 1.0
    other = got["PRSN_GNDR_ID", None]
    assert (other.PERSONS, other.KILLED) == (40, 13)
    # The men are fitted exactly but for what the penalty shifts: killed - expected = weight, and all expected deaths add up.
    weight = math.log(other.ODDS_RATIO)
    expected = 13 - weight
    constant = math.log(expected / (40 - expected)) - weight
    assert 60 / (1 + math.exp(-constant)) + expected == pytest.approx(6 + 13, rel=1e-9)


@pytest.mark.parametrize("severity", ["KILLED", "NOT INJURED"])
def test_equal_outcomes_tell_nothing(spark, severity):
    rows = [{"PRSN_NBR": str(i), "PRSN_GNDR_ID": g, "PRSN_INJRY_SEV_ID": severity} for i, g in enumerate(["MALE", "FEMALE", "FEMALE"])]
    got = K.fatality_risk_factors(persons(spark, *rows)).collect()
    assert len(got) == 6 and {r.ODDS_RATIO for r in got} == {1.0}


def test_no_persons(spark):
    assert K.fatality_risk_factors(persons(spark)).collect() == []


def plain_combinations(unit_rows, charge_rows, factor_rows, person_rows, percent):
    """Every frequent set, grown by one circumstance at a time."""
    found = {r.CRASH_ID: set() for r in unit_rows if r.CRASH_ID is not None}
    given = [(r.CRASH_ID, "CHARGE", r.CHARGE) for r in charge_rows] + [(r.CRASH_ID, "VEHICLE", r.VEH_BODY_STYL_ID) for r in unit_rows]
    given += [(r.CRASH_ID, "FACTOR", v) for r in factor_rows for v in (r.CONTRIB_FACTR_1_ID, r.CONTRIB_FACTR_2_ID)]
    for crash, kind, value in given:
        if crash in found and value not in (None, "", "NA", "NONE", "UNKNOWN"):
            found[crash].add(f"{kind}={value}")
    killed = {r.CRASH_ID for r in person_rows if r.PRSN_INJRY_SEV_ID == "KILLED"}
    crashes = defaultdict(set)
    for crash, items in found.items():
        for item in items:
            crashes[(item,)].add(crash)
    level = {c: ids for c, ids in crashes.items() if len(ids) * 100 >= percent * len(found)}
    out = {}
    while level:
        out |= {c: (len(ids), len(ids & killed)) for c, ids in level.items()}
        grown = {a + b[-1:]: level[a] & level[b] for a, b in combinations(sorted(level), 2) if a[:-1] == b[:-1]}
        level = {c: ids for c, ids in grown.items() if len(ids) * 100 >= percent * len(found)}
    return out


def mined(rows):
    got = {tuple(r.COMBINATION): (r.CRASHES, r.FATAL_CRASHES) for r in rows}
    assert len(got) == len(rows)
    return got


def test_combinations_equal_a_plain_search(spark, odd):
    opened = open_tables(spark, odd, (UNITS, CHARGES, FACTORS, PERSONS))
    tables = [opened[n] for n in (UNITS, CHARGES, FACTORS, PERSONS)]
    got = mined(K.dangerous_combinations(*tables).collect())
    assert got == plain_combinations(*[t.collect() for t in tables], percent=1)
    assert max(map(len, got)) > 2


def test_exactly_the_wanted_share_counts(spark):
    # 7 of 700 crashes is exactly 1 %; 0.01 * 700 is slightly more than 7 in floating point.
    cars = [{"CRASH_ID": str(i), "VEH_BODY_STYL_ID": "VAN" if i < 7 else "BUS" if i < 13 else "NA"} for i in range(700)]
    notes = [{"CRASH_ID": c, "CHARGE": "SPEED"} for c in ["0", "0", "1", "2", "3", "4", "5", "6", None, "elsewhere"]]
    deaths = [{"CRASH_ID": c, "PRSN_INJRY_SEV_ID": "KILLED"} for c in ("0", "0", "6", "650", None)]
    got = K.dangerous_combinations(units(spark, *cars), charges(spark, *notes), table(spark, FACTOR_COLUMNS, []), persons(spark, *deaths))
    assert mined(got.collect()) == {("CHARGE=SPEED",): (7, 2), ("VEHICLE=VAN",): (7, 2), ("CHARGE=SPEED", "VEHICLE=VAN"): (7, 2)}


def test_no_circumstances(spark):
    none = table(spark, FACTOR_COLUMNS, [])
    for cars in (units(spark), units(spark, {"CRASH_ID": "1"})):
        assert K.dangerous_combinations(cars, charges(spark), none, persons(spark)).collect() == []
