"""Aggregations, rankings and group tests over one table.

Every group-by here is partially aggregated before its shuffle, so a key that
holds a large share of the rows (the placeholder crash, the home licence
state) reaches the reducers as one partial row per map task.  Rankings sort
only the rows they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import exact_total
from roadstats.operators import (
    arg_max,
    groups_having,
    groups_without,
    leaders_per_group,
    number_rows,
    pivot_count,
    rank_slice,
    semi_join_small,
)
from roadstats.plans.reports import dec_sql, persons_per_state, top_states_by_persons


def count_rows(units: DataFrame, label: str = "UNIT_ROWS") -> DataFrame:
    """Number of rows, repeats included; 0 for an empty table."""
    return units.agg(F.count(F.lit(1)).alias(label))


COUNT_ROWS_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS UNIT_ROWS FROM units"


def scalar_result(df: DataFrame, label: str) -> DataFrame:
    """A whole-table count as a labelled one-row table, computed in the cluster (no collect)."""
    return df.agg(F.count(F.lit(1)).alias(label))


SCALAR_RESULT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS CHARGE_ROWS FROM charges"


def group_count(persons: DataFrame) -> DataFrame:
    """Person rows per licence state (NULL a state)."""
    return persons.groupBy("DRVR_LIC_STATE_ID").count()


GROUP_COUNT_SQL = "SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS count FROM primary_person GROUP BY 1"


def group_count_multi(units: DataFrame) -> DataFrame:
    """Unit rows per (make, colour) pair, NULL a value in either place."""
    return units.groupBy("VEH_MAKE_ID", "VEH_COLOR_ID").count()


GROUP_COUNT_MULTI_SQL = "SELECT VEH_MAKE_ID, VEH_COLOR_ID, CAST(COUNT(*) AS BIGINT) AS count FROM units GROUP BY 1, 2"


def group_count_column(persons: DataFrame) -> DataFrame:
    """Per driver ZIP, the number of rows with a crash id (not distinct)."""
    return persons.groupBy("DRVR_ZIP").agg(F.count("CRASH_ID").alias("ZIP_ROWS"))


GROUP_COUNT_COLUMN_SQL = "SELECT DRVR_ZIP, CAST(COUNT(CRASH_ID) AS BIGINT) AS ZIP_ROWS FROM primary_person GROUP BY 1"


def group_sum(units: DataFrame) -> DataFrame:
    """Injuries per make: numeric values summed, then truncated; NULL when none is numeric."""
    return units.groupBy("VEH_MAKE_ID").agg(exact_total("TOT_INJRY_CNT").alias("INJURIES"))


GROUP_SUM_SQL = f"""
SELECT VEH_MAKE_ID, CAST(trunc(SUM({dec_sql('TOT_INJRY_CNT')})) AS BIGINT) AS INJURIES FROM units GROUP BY 1
"""


def distinct_keys(units: DataFrame) -> DataFrame:
    """Distinct crashes having a unit flagged hit-and-run (exactly ``'Y'``)."""
    return groups_having(units, "CRASH_ID", F.col("VEH_HNR_FL") == "Y")


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM units WHERE VEH_HNR_FL = 'Y' AND CRASH_ID IS NOT NULL"


def count_distinct_keys(charges: DataFrame) -> DataFrame:
    """Distinct crash ids (exact text) among speeding charges."""
    speeding = charges.where(F.col("CHARGE").contains("SPEED"))
    return speeding.agg(F.count_distinct("CRASH_ID").alias("SPEEDING_CRASHES"))


COUNT_DISTINCT_KEYS_SQL = """
SELECT CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS SPEEDING_CRASHES FROM charges WHERE contains(CHARGE, 'SPEED')
"""


def units_per_make(units: DataFrame) -> DataFrame:
    """Unit rows per make (NULL a make)."""
    return units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("UNITS"))


def sort_desc(units: DataFrame) -> DataFrame:
    """Every make numbered by unit rows descending, ties by make, NULL last."""
    return number_rows(units_per_make(units), "UNITS", "VEH_MAKE_ID", "POSITION")


_MAKES_RANKED_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS UNITS,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS POSITION
FROM units GROUP BY VEH_MAKE_ID
"""

SORT_DESC_SQL = _MAKES_RANKED_SQL


def make_rank_slice(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes at positions ``lo``..``hi`` by unit rows, with their position."""
    return rank_slice(units_per_make(units), "UNITS", "VEH_MAKE_ID", lo, hi, position="POSITION")


RANK_SLICE_SQL = f"SELECT * FROM ({_MAKES_RANKED_SQL}) t WHERE POSITION BETWEEN 3 AND 5"


def top_per_group(units: DataFrame) -> DataFrame:
    """For each body style, its most frequent colour or colours with their unit counts."""
    counts = units.groupBy("VEH_BODY_STYL_ID", "VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("UNITS"))
    return leaders_per_group(counts, "VEH_BODY_STYL_ID", "UNITS")


TOP_PER_GROUP_SQL = """
WITH c AS (SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, CAST(COUNT(*) AS BIGINT) AS UNITS FROM units GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, UNITS FROM (
  SELECT *, max(UNITS) OVER (PARTITION BY VEH_BODY_STYL_ID) AS best FROM c) t
WHERE UNITS = best
"""


def gender_pivot(persons: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Per crash (NULL one crash): rows with gender exactly ``MALE`` and ``FEMALE``."""
    return pivot_count(persons, "CRASH_ID", "PRSN_GNDR_ID", ("MALE", "FEMALE"), fill_zero=fill_zero)


PIVOT_COUNT_SQL = """
SELECT CRASH_ID,
       CAST(NULLIF(COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE'), 0) AS BIGINT) AS MALE,
       CAST(NULLIF(COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE'), 0) AS BIGINT) AS FEMALE
FROM primary_person GROUP BY CRASH_ID
"""

FILL_NULLS_SQL = """
SELECT CRASH_ID,
       CAST(COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE') AS BIGINT) AS MALE,
       CAST(COUNT(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE') AS BIGINT) AS FEMALE
FROM primary_person GROUP BY CRASH_ID
"""


def fill_nulls(persons: DataFrame) -> DataFrame:
    """The gender cross-tab with missing counts set to 0; the crash column is never filled."""
    return gender_pivot(persons).fillna(0, subset=["MALE", "FEMALE"])


def persons_without_females(persons: DataFrame) -> DataFrame:
    """Every person row of crashes having no row whose gender is exactly ``'FEMALE'``."""
    return groups_without(persons, "CRASH_ID", F.col("PRSN_GNDR_ID") == "FEMALE")


GROUPS_WITHOUT_SQL = """
SELECT * FROM primary_person p
WHERE p.CRASH_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
"""


def top_state_persons(persons: DataFrame, n: int = 25) -> DataFrame:
    """Person rows whose licence state is among the ``n`` states with most rows.

    The list has at most ``n`` rows and is broadcast; a NULL state takes its
    slot but matches nothing.
    """
    states = top_states_by_persons(persons, n).select("DRVR_LIC_STATE_ID")
    kept = semi_join_small(persons, states, "DRVR_LIC_STATE_ID")
    return kept.select("CRASH_ID", "PRSN_NBR", "DRVR_LIC_STATE_ID")


TOP_N_MEMBERSHIP_SQL = """
WITH ts AS (SELECT DRVR_LIC_STATE_ID FROM primary_person GROUP BY 1
            ORDER BY COUNT(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
SELECT CRASH_ID, PRSN_NBR, DRVR_LIC_STATE_ID FROM primary_person
WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ts)
"""


def top_state(persons: DataFrame) -> DataFrame:
    """The licence state with most person rows and that count (``PERSONS``)."""
    return arg_max(persons_per_state(persons), "PERSONS", "DRVR_LIC_STATE_ID")


ARG_MAX_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS PERSONS FROM primary_person GROUP BY 1
ORDER BY PERSONS DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""
