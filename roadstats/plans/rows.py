"""Row-level queries: projections, derived columns and filters over one table.

These are the building blocks the reports are made of, each usable on its
own.  Every one is a narrow transformation (no shuffle); the filters are
simple comparisons on stored columns, so Spark pushes them into the Parquet
scan, and only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import add_numbers, decimal_value, first_digits, integer_above, integer_part
from roadstats.plans.reports import (
    CAR_STYLES,
    DAMAGE_SENTINELS,
    dec_sql,
    int_sql,
    level_above_sql,
    severe_insured,
)

PERSON_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID",
    "DEATH_CNT", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "PRSN_ETHNICITY_ID",
    "PRSN_ALC_RSLT_ID", "DRVR_ZIP",
)


def project(units: DataFrame) -> DataFrame:
    """Crash, make and body style of every unit row, values unchanged."""
    return units.select("CRASH_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID")


PROJECT_SQL = "SELECT CRASH_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units"


def derive_column(units: DataFrame) -> DataFrame:
    """Adds ``TWO_WHEELER``: whether the upper-cased body style contains ``MOTORCYCLE`` (NULL for NULL)."""
    two_wheeler = F.upper("VEH_BODY_STYL_ID").contains("MOTORCYCLE")
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", two_wheeler.alias("TWO_WHEELER"))


DERIVE_COLUMN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE') AS TWO_WHEELER FROM units
"""


def drop_columns(persons: DataFrame, columns: tuple[str, ...] = ("DEATH_CNT",)) -> DataFrame:
    """Person rows without the columns that would clash in a later join with units."""
    return persons.drop(*columns)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (DEATH_CNT) FROM primary_person"


def alias_column(units: DataFrame) -> DataFrame:
    """Make, style and colour under short names, values unchanged."""
    return units.select(
        F.col("VEH_MAKE_ID").alias("MAKE"), F.col("VEH_BODY_STYL_ID").alias("STYLE"), F.col("VEH_COLOR_ID").alias("COLOUR")
    )


ALIAS_COLUMN_SQL = "SELECT VEH_MAKE_ID AS MAKE, VEH_BODY_STYL_ID AS STYLE, VEH_COLOR_ID AS COLOUR FROM units"


def filter_equal(persons: DataFrame, value: str = "KILLED") -> DataFrame:
    """Person rows whose injury severity is exactly ``value``."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == value)


FILTER_EQUAL_SQL = "SELECT * FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED'"


def filter_not_equal(units: DataFrame, sentinel: str = "NA") -> DataFrame:
    """Units whose make is neither NULL nor exactly ``sentinel``."""
    return units.where(F.col("VEH_MAKE_ID") != sentinel).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID")


FILTER_NOT_EQUAL_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE VEH_MAKE_ID <> 'NA'"


def filter_numeric_text(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Person rows whose death count denotes an integer above ``threshold``; junk never passes."""
    return persons.where(integer_above("DEATH_CNT", threshold)).select("CRASH_ID", "PRSN_NBR", "DEATH_CNT")


FILTER_NUMERIC_TEXT_SQL = f"SELECT CRASH_ID, PRSN_NBR, DEATH_CNT FROM primary_person WHERE {int_sql('DEATH_CNT')} > 2"


def filter_range(units: DataFrame, lo: float = 2, hi: float = 4) -> DataFrame:
    """Units whose injury count, read as a decimal number, lies in ``[lo, hi]``."""
    return units.where(decimal_value("TOT_INJRY_CNT").between(lo, hi)).select("CRASH_ID", "UNIT_NBR", "TOT_INJRY_CNT")


FILTER_RANGE_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT FROM units WHERE {dec_sql('TOT_INJRY_CNT')} BETWEEN 2 AND 4
"""


def filter_in(units: DataFrame, styles: tuple[str, ...] = CAR_STYLES) -> DataFrame:
    """Units whose body style is exactly one of ``styles`` (the cars of report 8)."""
    return units.where(F.col("VEH_BODY_STYL_ID").isin(*styles)).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID")


FILTER_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE', 'POLICE CAR')
"""


def filter_not_in(units: DataFrame, excluded: tuple[str, ...] = DAMAGE_SENTINELS) -> DataFrame:
    """Units whose first damage scale is present and none of ``excluded``."""
    return units.where(~F.col("VEH_DMAG_SCL_1_ID").isin(*excluded)).select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID")


FILTER_NOT_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units
WHERE VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')
"""


def filter_like(charges: DataFrame, text: str = "SPEED") -> DataFrame:
    """Charges whose text contains ``text``, case-sensitively (speeding charges)."""
    return charges.where(F.col("CHARGE").contains(text)).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE")


FILTER_LIKE_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM charges WHERE contains(CHARGE, 'SPEED')"


def filter_not_null(persons: DataFrame) -> DataFrame:
    """Person rows that carry a driver ZIP ('' and 'NA' are values)."""
    return persons.where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "PRSN_NBR", "DRVR_ZIP")


FILTER_NOT_NULL_SQL = "SELECT CRASH_ID, PRSN_NBR, DRVR_ZIP FROM primary_person WHERE DRVR_ZIP IS NOT NULL"


def filter_boolean(units: DataFrame) -> DataFrame:
    """Insured units with either damage scale above level 4, under three-valued logic."""
    return severe_insured(units).select("CRASH_ID", "UNIT_NBR", "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")


FILTER_BOOLEAN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, FIN_RESP_TYPE_ID, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM units
WHERE contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND ({level_above_sql('VEH_DMAG_SCL_1_ID')} OR {level_above_sql('VEH_DMAG_SCL_2_ID')})
"""


def upper_case(units: DataFrame) -> DataFrame:
    """Body style upper-cased (Unicode rules), as used to match styles in any case."""
    return units.select("CRASH_ID", "UNIT_NBR", F.upper("VEH_BODY_STYL_ID").alias("STYLE_UPPER"))


UPPER_CASE_SQL = "SELECT CRASH_ID, UNIT_NBR, upper(VEH_BODY_STYL_ID) AS STYLE_UPPER FROM units"


def extract_number(units: DataFrame) -> DataFrame:
    """First run of digits in the first damage scale ('' without digits, NULL for NULL)."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", first_digits("VEH_DMAG_SCL_1_ID").alias("LEVEL_DIGITS"))


EXTRACT_NUMBER_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS LEVEL_DIGITS FROM units
"""


def add_numeric_text(units: DataFrame) -> DataFrame:
    """Injuries plus deaths of each unit row; NULL when either is not a number."""
    return units.select("CRASH_ID", "UNIT_NBR", add_numbers("TOT_INJRY_CNT", "DEATH_CNT").alias("CASUALTIES"))


ADD_NUMERIC_TEXT_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, {dec_sql('TOT_INJRY_CNT')} + {dec_sql('DEATH_CNT')} AS CASUALTIES FROM units
"""


def parse_count_text(persons: DataFrame) -> DataFrame:
    """The integer each death count denotes (fraction truncated), NULL for junk."""
    return persons.select("CRASH_ID", "PRSN_NBR", "DEATH_CNT", integer_part("DEATH_CNT").alias("DEATH_N"))


PARSE_COUNT_TEXT_SQL = f"SELECT CRASH_ID, PRSN_NBR, DEATH_CNT, {int_sql('DEATH_CNT')} AS DEATH_N FROM primary_person"
