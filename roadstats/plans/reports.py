"""The ten crash reports, as pure functions from input DataFrames to one lazy DataFrame.

Numbering follows the report run: 1 male fatalities, 2 two-wheelers, 3 makes
with fatal undeployed airbags, 4 licensed hit-and-runs, 5 top state without
females, 6 makes placed 3rd-5th by casualties, 7 top ethnicity per body
style, 8 top ZIPs with alcohol, 9 insured severe damage without property
damage, 10 top makes in speeding charges.

What they compute, exactly:

* Pairs and triples are rows of different tables sharing a non-NULL
  ``CRASH_ID``: every person of a crash is credited to every unit of it and
  repeated rows multiply.  They are counted per crash and multiplied
  (``roadstats.operators.pairs``), never materialised.
* Text is compared exactly (case and spaces matter) unless a report
  upper-cases it; numbers stored as text are parsed leniently.
* Every top-k breaks ties on the key ascending, NULL last.

Each report has a reference query in DuckDB SQL over views named like the
tables, written in the plain join-then-count form so that it checks the
per-crash rewrites independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import exact_total, integer_above, level_above
from roadstats.operators import (
    arg_max,
    groups_having,
    leaders_per_group,
    pair_count,
    per_crash,
    rank_slice,
    semi_join_small,
    top_k,
    weighted_pairs,
    with_long,
)

CRASH = "CRASH_ID"
MAKE = "VEH_MAKE_ID"
STYLE = "VEH_BODY_STYL_ID"
COLOR = "VEH_COLOR_ID"
STATE = "DRVR_LIC_STATE_ID"
ZIP = "DRVR_ZIP"
LICENCE = "DRVR_LIC_TYPE_ID"

# Body styles counted as cars by report 8 (exact text; 'POLICE CAR/TRUCK' is not one).
CAR_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE", "POLICE CAR")
# Licence types counted as valid by report 4 (the final dot is part of the value).
VALID_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Damage-scale values that never count as a level.
DAMAGE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")

# DuckDB versions of the text parsers in roadstats.functions.
_INT_SQL = r"TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*\z', 1) AS BIGINT)"
_DEC_SQL = r"TRY_CAST(regexp_extract({c}, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*\z', 1) AS DOUBLE)"


def int_sql(c: str) -> str:
    return _INT_SQL.format(c=c)


def dec_sql(c: str) -> str:
    return _DEC_SQL.format(c=c)


def level_above_sql(c: str, n: int = 4) -> str:
    return (f"({c} IS NOT NULL AND {c} NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE') "
            f"AND COALESCE(TRY_CAST(regexp_extract({c}, '[0-9]+', 0) AS BIGINT) > {n}, FALSE))")


# ---------------------------------------------------------------- report 1

def male_fatality_count(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Person rows of males (exactly ``'MALE'``) whose own death count exceeds ``threshold``."""
    hits = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & integer_above("DEATH_CNT", threshold))
    return hits.agg(F.count(F.lit(1)).alias("NO_OF_MALE_KILLED"))


MALE_FATALITY_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS NO_OF_MALE_KILLED FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND {int_sql('DEATH_CNT')} > 2
"""


# ---------------------------------------------------------------- report 2

def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose upper-cased body style contains ``MOTORCYCLE``."""
    hits = units.where(F.upper("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    return hits.agg(F.count(F.lit(1)).alias("NO_OF_TWO_WHEELERS_BOOKED_FOR_CRASHES"))


TWO_WHEELER_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS NO_OF_TWO_WHEELERS_BOOKED_FOR_CRASHES FROM units
WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
"""


# ---------------------------------------------------------------- report 3

def fatal_no_airbag_make_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Pairs of a unit with a real make and a killed person whose airbag did not deploy, per make."""
    killed = (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    real_make = F.col(MAKE).isNotNull() & (F.col(MAKE) != "NA")
    return pair_count(units, persons, [MAKE], "count", left_keys=[MAKE], left_where=real_make, right_where=killed)


def top_makes_fatal_no_airbag_ranked(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Report 3's ranking with its counts: ``VEH_MAKE_ID``, ``count``."""
    return with_long(top_k(fatal_no_airbag_make_counts(units, persons), "count", MAKE, k), "count")


def top_makes_fatal_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes most often paired with killed persons whose airbag did not deploy."""
    return top_makes_fatal_no_airbag_ranked(units, persons, k).select(MAKE)


TOP_MAKES_FATAL_NO_AIRBAG_RANKED_SQL = """
SELECT u.VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

TOP_MAKES_FATAL_NO_AIRBAG_SQL = f"SELECT VEH_MAKE_ID FROM ({TOP_MAKES_FATAL_NO_AIRBAG_RANKED_SQL}) t"


# ---------------------------------------------------------------- report 4

def licensed_hit_and_run_crashes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct crashes with a hit-and-run unit and a person holding a valid licence."""
    hit_and_run = groups_having(units, CRASH, F.col("VEH_HNR_FL") == "Y")
    licensed = groups_having(persons, CRASH, F.col(LICENCE).isin(*VALID_LICENCES))
    return hit_and_run.join(licensed, CRASH)


def licensed_hit_and_run_count(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Number of crashes with a hit-and-run unit and a validly licensed person (any unit)."""
    return licensed_hit_and_run_crashes(units, persons).agg(F.count(F.lit(1)).alias("NO_OF_VEHICLES"))


LICENSED_HIT_AND_RUN_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT u.CRASH_ID) AS BIGINT) AS NO_OF_VEHICLES
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


# ---------------------------------------------------------------- report 5

def persons_by_state_without_females(persons: DataFrame) -> DataFrame:
    """Person rows per licence state among crashes with no row whose gender is exactly ``'FEMALE'``.

    Persons are first reduced to one row per (crash, state) with a female
    flag by a partially aggregated group-by; the crash-level test is then a
    window over those reduced rows, so a crash holding a large share of the
    table contributes only one row per state to its window partition.
    """
    female = F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False))
    per_state = (
        persons.where(F.col(CRASH).isNotNull())
        .groupBy(CRASH, STATE)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(female).alias("_female"))
    )
    crash_has_female = F.max("_female").over(Window.partitionBy(CRASH))
    kept = per_state.withColumn("_crash_female", crash_has_female).where(~F.col("_crash_female"))
    return kept.groupBy(STATE).agg(F.sum("_n").alias("accident_count"))


def top_state_without_females(persons: DataFrame) -> DataFrame:
    """The licence state with most person rows among crashes without a female; at most one row."""
    return arg_max(persons_by_state_without_females(persons), "accident_count", STATE)


TOP_STATE_WITHOUT_FEMALES_SQL = """
SELECT p.DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS accident_count
FROM primary_person p
WHERE p.CRASH_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY p.DRVR_LIC_STATE_ID
ORDER BY accident_count DESC, p.DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


# ---------------------------------------------------------------- report 6

def casualty_totals(units: DataFrame) -> DataFrame:
    """Per real make (not NULL, not ``'NA'``): injuries plus deaths of its units, truncated to bigint.

    A row adds nothing when either count is not a number; a make with no
    usable row has a NULL total.
    """
    real = units.where(F.col(MAKE).isNotNull() & (F.col(MAKE) != "NA"))
    return real.groupBy(MAKE).agg(exact_total("TOT_INJRY_CNT", "DEATH_CNT").alias("TOTAL"))


def makes_by_casualties(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes at positions ``lo``..``hi`` by casualty total, NULL totals last, ties by make."""
    return rank_slice(casualty_totals(units), "TOTAL", MAKE, lo, hi)


CASUALTY_TOTALS_SQL = f"""
SELECT VEH_MAKE_ID, CAST(trunc(SUM({dec_sql('TOT_INJRY_CNT')} + {dec_sql('DEATH_CNT')})) AS BIGINT) AS TOTAL
FROM units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
"""

MAKES_BY_CASUALTIES_3_TO_5_SQL = f"""
SELECT VEH_MAKE_ID, TOTAL FROM ({CASUALTY_TOTALS_SQL}) t
ORDER BY TOTAL DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 3 OFFSET 2
"""


# ---------------------------------------------------------------- report 7

def ethnicity_pairs_by_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per (body style, ethnicity), NULL a value in both."""
    return pair_count(units, persons, [STYLE, "PRSN_ETHNICITY_ID"], "PAIRS",
                      left_keys=[STYLE], right_keys=["PRSN_ETHNICITY_ID"])


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, every ethnicity tied for the most pairs with its units."""
    pairs = ethnicity_pairs_by_style(units, persons)
    return leaders_per_group(pairs, STYLE, "PAIRS").select(STYLE, "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, max(n) OVER (PARTITION BY VEH_BODY_STYL_ID) AS best FROM c) t
WHERE n = best
"""


# ---------------------------------------------------------------- report 8

def top_zips_alcohol(units: DataFrame, persons: DataFrame, k: int = 5, cars: tuple[str, ...] = CAR_STYLES) -> DataFrame:
    """The ``k`` driver ZIPs with most car-person pairs whose person tested exactly ``'Positive'``."""
    car_rows = per_crash(units, (), "_cars", F.col(STYLE).isin(*cars))
    positive = per_crash(persons, [ZIP], "_persons", (F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col(ZIP).isNotNull())
    counts = weighted_pairs([car_rows, positive], ["_cars", "_persons"], [ZIP], "CRASH_COUNT")
    return with_long(top_k(counts, "CRASH_COUNT", ZIP, k), "CRASH_COUNT")


TOP_ZIPS_ALCOHOL_SQL = """
SELECT p.DRVR_ZIP, CAST(COUNT(*) AS BIGINT) AS CRASH_COUNT
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE', 'POLICE CAR')
  AND p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
ORDER BY CRASH_COUNT DESC, p.DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- report 9

def severe_insured_test(threshold: int = 4) -> Column:
    """A unit has an insurance and a damage scale above ``threshold``."""
    insured = F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
    severe = level_above("VEH_DMAG_SCL_1_ID", threshold, DAMAGE_SENTINELS) | level_above(
        "VEH_DMAG_SCL_2_ID", threshold, DAMAGE_SENTINELS)
    return insured & severe


def severe_insured(units: DataFrame, threshold: int = 4) -> DataFrame:
    """Unit rows with an insurance and a damage scale above ``threshold``."""
    return units.where(severe_insured_test(threshold))


def insured_severe_no_property_damage(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a ``'NONE'`` property-damage note and an insured, badly damaged unit."""
    no_property = groups_having(damages, CRASH, F.col("DAMAGED_PROPERTY") == "NONE")
    insured = severe_insured(units).where(F.col(CRASH).isNotNull()).select(CRASH).distinct()
    return no_property.join(insured, CRASH)


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
SELECT DISTINCT u.CRASH_ID
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE' AND u.FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND ({level_above_sql('u.VEH_DMAG_SCL_1_ID')} OR {level_above_sql('u.VEH_DMAG_SCL_2_ID')})
"""


# ---------------------------------------------------------------- report 10

def persons_per_state(persons: DataFrame) -> DataFrame:
    """Person rows per licence state, NULL a state."""
    return persons.groupBy(STATE).agg(F.count(F.lit(1)).alias("PERSONS"))


def top_states_by_persons(persons: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` licence states with most person rows: state, ``PERSONS``, ``POSITION``."""
    return top_k(persons_per_state(persons), "PERSONS", STATE, k, position="POSITION")


def licensed_color_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per unit colour whose person holds exactly ``'DRIVER LICENSE'``."""
    return pair_count(units, persons, [COLOR], "PAIRS", left_keys=[COLOR],
                      right_where=F.col(LICENCE) == "DRIVER LICENSE")


def top_colors_licensed(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours with most licensed pairs: colour, ``PAIRS``, ``POSITION``."""
    return with_long(top_k(licensed_color_pairs(units, persons), "PAIRS", COLOR, k, position="POSITION"), "PAIRS")


def top_makes_speeding(charges: DataFrame, persons: DataFrame, units: DataFrame,
                       k: int = 5, n_states: int = 25, n_colors: int = 10) -> DataFrame:
    """Top makes by (speeding charge, licensed person of a top state, unit of a top colour) triples.

    The two top lists have at most ``n_states`` and ``n_colors`` rows, so
    they are broadcast; a NULL in a list takes its slot but matches nothing.
    """
    states = top_states_by_persons(persons, n_states).select(STATE)
    colors = top_colors_licensed(units, persons, n_colors).select(COLOR)
    licensed = persons.where(F.col(LICENCE) == "DRIVER LICENSE")
    speeding = per_crash(charges, (), "_charges", F.col("CHARGE").contains("SPEED"))
    drivers = per_crash(semi_join_small(licensed, states, STATE), (), "_persons")
    vehicles = per_crash(semi_join_small(units, colors, COLOR), [MAKE], "_units")
    triples = weighted_pairs([speeding, drivers, vehicles], ["_charges", "_persons", "_units"], [MAKE], "count")
    return with_long(top_k(triples, "count", MAKE, k), "count")


TOP_STATES_BY_PERSONS_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS PERSONS,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS POSITION
FROM primary_person GROUP BY DRVR_LIC_STATE_ID
ORDER BY POSITION LIMIT 25
"""

TOP_COLORS_LICENSED_SQL = """
SELECT u.VEH_COLOR_ID, CAST(COUNT(*) AS BIGINT) AS PAIRS,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, u.VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS POSITION
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
GROUP BY u.VEH_COLOR_ID
ORDER BY POSITION LIMIT 10
"""

TOP_MAKES_SPEEDING_SQL = f"""
WITH ts AS (SELECT DRVR_LIC_STATE_ID FROM ({TOP_STATES_BY_PERSONS_SQL}) a),
     tc AS (SELECT VEH_COLOR_ID FROM ({TOP_COLORS_LICENSED_SQL}) b)
SELECT u.VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS count
FROM charges c
JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON u.CRASH_ID = c.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
  AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ts)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM tc)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
