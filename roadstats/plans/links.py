"""Rows that joins lose: those whose crash and unit number no vehicle has.

Links are text, so `` 20418833`` and ``20418833.0`` lose their rows silently.
The report lists every lost link with its number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators import unmatched
from roadstats.plans.vehicles import VEHICLE
from roadstats.sources.staging import stage
from roadstats.tables import UNITS


def unlinked_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and link (``CRASH_ID``, ``UNIT_NBR``) that finds no unit: its ``ROWS``, and whether units have the crash.

    A table without ``UNIT_NBR`` is linked by ``CRASH_ID`` alone.  A NULL links to
    nothing.  Rows are first counted per link; what remains of a crash with very
    many of them is split when it is matched, since the counts are stored before.
    """
    units = tables[UNITS]
    links = []
    for name, table in tables.items():
        if name == UNITS:
            continue
        unit = F.col("UNIT_NBR") if "UNIT_NBR" in table.columns else F.lit(None).cast("string")
        by_crash = F.lit("UNIT_NBR" not in table.columns)
        links.append(table.groupBy("CRASH_ID", unit.alias("UNIT_NBR")).agg(F.count(F.lit(1)).alias("ROWS"))
                     .select(F.lit(name).alias("TABLE_NAME"), "CRASH_ID", "UNIT_NBR", "ROWS", by_crash.alias("_by_crash")))
    counted = stage(reduce(DataFrame.unionByName, links), "links")
    lost = stage(unmatched(counted, units, *VEHICLE), "unmatched-links")
    crashes = stage(units.select("CRASH_ID").dropna().distinct().withColumn("_known", F.lit(True)), "crashes")
    known = F.coalesce("_known", F.lit(False))
    return lost.join(crashes, "CRASH_ID", "left").where(~(F.col("_by_crash") & known)).select(
        "TABLE_NAME", "CRASH_ID", "UNIT_NBR", "ROWS", known.alias("CRASH_KNOWN"))


def _unlinked_sql(name: str, by_crash: bool) -> str:
    unit, same = ("CAST(NULL AS VARCHAR)", "") if by_crash else ("t.UNIT_NBR", " AND u.UNIT_NBR = t.UNIT_NBR")
    return f"""
SELECT '{name}' AS TABLE_NAME, t.CRASH_ID, {unit} AS UNIT_NBR, COUNT(*) AS ROWS,
       COALESCE(t.CRASH_ID IN (SELECT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL), FALSE) AS CRASH_KNOWN
FROM {name} t WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = t.CRASH_ID{same}) GROUP BY 1, 2, 3, 5"""


UNLINKED_ROWS_SQL = "\nUNION ALL".join(
    _unlinked_sql(name, name == "damages") for name in ("primary_person", "charges", "endorsements", "restrictions", "damages"))
