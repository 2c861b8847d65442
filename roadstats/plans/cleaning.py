"""Cleaned copies of the input tables, with every row accounted for.

Crash numbers arrive as ``20418833``, `` 20418833`` and ``20418833.0``, which match
nothing in a join.  Cleaning gives each row its plain crash number, keeps one of
rows that are then equal, and sets rows without a usable number aside unchanged.

Both kinds of rows leave in one pass over a table: it is written partitioned by
``row_state``, so the cleaned and the quarantined rows lie in folders of their own
and replace an earlier run's together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadstats.operators.groups import distinct_rows
from roadstats.tables import INPUT_TABLES

CRASH = "CRASH_ID"
STATE = "row_state"
CLEAN, QUARANTINED = "clean", "quarantined"

# Spaces, digits, perhaps a dot and zeros, spaces.
CRASH_NUMBER = r"^ *([0-9]+)(\.0+)? *\z"


def crash_number(column: str | Column = CRASH) -> Column:
    """The digits of a usable crash number, leading zeros kept; NULL for any other text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column.rlike(CRASH_NUMBER), F.regexp_extract(column, CRASH_NUMBER, 1))


def routed_rows(table: DataFrame, count: int | None = None) -> DataFrame:
    """The rows to keep, stored, each with its ``row_state``; ``count`` is the table's number of rows, if known.

    Only rows that may be repeated are shuffled.  Every quarantined row stays as it came.
    """
    number = crash_number()
    tagged = table.withColumn(STATE, F.when(number.isNull(), QUARANTINED).otherwise(CLEAN)).withColumn(CRASH, F.coalesce(number, CRASH))
    return distinct_rows(tagged, table.count() if count is None else count, F.col(STATE) == CLEAN)


def cleaned_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_cleaned(table: DataFrame, root: str, name: str, state: str = CLEAN) -> DataFrame:
    """The cleaned (or quarantined) rows written for ``table``, with its columns."""
    stored = StructType([*table.schema.fields, StructField(STATE, StringType())])
    return table.sparkSession.read.schema(stored).parquet(cleaned_path(root, name)).where(F.col(STATE) == state).drop(STATE)


def _account(name: str, table: DataFrame, root: str) -> DataFrame:
    """What became of the rows of one table, counted in the table and in what was written."""
    given = table.agg(F.count(F.lit(1)).alias("ROWS_READ"), F.count_if(crash_number() != F.col(CRASH)).alias("ROWS_REPAIRED"),
                      F.count(crash_number()).alias("_usable"))
    kept = read_cleaned(table, root, name).agg(F.count(F.lit(1)).alias("ROWS_KEPT"))
    aside = read_cleaned(table, root, name, QUARANTINED).agg(F.count(F.lit(1)).alias("ROWS_QUARANTINED"))
    # Three tables of one row each.
    return given.join(F.broadcast(kept), how="cross").join(F.broadcast(aside), how="cross").select(
        F.lit(name).alias("TABLE_NAME"), "ROWS_READ", "ROWS_QUARANTINED", "ROWS_REPAIRED",
        (F.col("_usable") - F.col("ROWS_KEPT")).alias("ROWS_REPEATED"), "ROWS_KEPT")


def clean_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the cleaned copy of each table under ``root`` and return one row of counts per table.

    ``ROWS_READ`` is the sum of ``ROWS_QUARANTINED``, ``ROWS_REPEATED`` and
    ``ROWS_KEPT``.  Cleaning a cleaned table changes nothing.  ``root`` must not be
    where the tables themselves lie.
    """
    for name, table in tables.items():
        routed_rows(table).write.mode("overwrite").partitionBy(STATE).parquet(cleaned_path(root, name))
    return reduce(DataFrame.unionByName, [_account(name, table, root) for name, table in tables.items()])


def _clean_table_sql(name: str) -> str:
    number = r"NULLIF(regexp_extract(CRASH_ID, '^ *([0-9]+)(\.0+)? *\z', 1), '')"
    kept = f"(SELECT COUNT(CRASH_ID) FROM (SELECT DISTINCT * REPLACE ({number} AS CRASH_ID) FROM {name}) d)"
    return f"""
SELECT '{name}' AS TABLE_NAME, COUNT(*) AS ROWS_READ, COUNT(*) - COUNT(n) AS ROWS_QUARANTINED, COUNT(*) FILTER (n <> CRASH_ID) AS ROWS_REPAIRED,
       COUNT(n) - {kept} AS ROWS_REPEATED, {kept} AS ROWS_KEPT
FROM (SELECT CRASH_ID, {number} AS n FROM {name}) t"""


CLEAN_TABLES_SQL = "\nUNION ALL".join(map(_clean_table_sql, INPUT_TABLES))
