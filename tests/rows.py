"""Small hand-built tables for edge-case tests.

Every column is nullable text, as in the real inputs; columns a test does not
set are NULL.  The values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.sources import text_schema

PERSON_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID",
    "DEATH_CNT", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "PRSN_ETHNICITY_ID",
    "PRSN_ALC_RSLT_ID", "DRVR_ZIP",
]
UNIT_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VIN",
    "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "TOT_INJRY_CNT",
    "DEATH_CNT", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
]
CHARGE_COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"]
DAMAGE_COLUMNS = ["CRASH_ID", "DAMAGED_PROPERTY"]


def table(spark: SparkSession, columns: list[str], rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, text_schema(columns))


def persons(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, PERSON_COLUMNS, list(rows))


def units(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, UNIT_COLUMNS, list(rows))


def charges(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, CHARGE_COLUMNS, list(rows))


def damages(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, DAMAGE_COLUMNS, list(rows))
