"""One spelling per code, so that exact tests stop missing rows.

``'UNSAFE SPE ED'``, ``'unsafe speed'`` and ``'UNSAFE SPEED'`` are one code.  The
spelling that most rows have becomes the standard, and each table is written again
with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage
from roadstats.tables import CHARGES, DAMAGES, ENDORSEMENTS, FACTORS, PERSONS, RESTRICTIONS, UNITS

CODED_TABLES = (PERSONS, UNITS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS, FACTORS)
# Spellings to replace that are sent to every task; more of them are joined by a shuffle.
MOST_SENT = 50_000


def code_columns(columns: Sequence[str]) -> list[str]:
    """Columns that hold codes: flags, ids other than the crash number, offences and damaged property."""
    return [c for c in columns if c != "CRASH_ID" and c.endswith(("_ID", "_FL")) or c in ("CHARGE", "DAMAGED_PROPERTY")]


def code_of(value: Column) -> Column:
    """What spellings of a code have in common: upper case, without white space and full stops."""
    return F.upper(F.regexp_replace(value, r"(?U)[\s.]", ""))


def variant_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and code column, every spelling that isn't the standard, with its ``STANDARD`` and ``ROWS``.

    A table is read once for all of its columns.  The standard has most rows; a tie
    goes to the smaller text.
    """
    counted = []
    for name, table in tables.items():
        entries = F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("VALUE")) for c in code_columns(table.columns)]))
        counted.append(table.select(entries.alias("_entry")).select(F.lit(name).alias("TABLE_NAME"), "_entry.*").where("VALUE IS NOT NULL")
                       .groupBy("TABLE_NAME", "COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("ROWS")))
    spellings = stage(reduce(DataFrame.unionByName, counted).withColumn("_code", code_of(F.col("VALUE"))), "spellings")
    code = ["TABLE_NAME", "COLUMN_NAME", "_code"]
    standards = spellings.groupBy(*code).agg(F.min_by("VALUE", F.struct(-F.col("ROWS"), "VALUE")).alias("STANDARD"))
    return spellings.join(standards, code).where("VALUE <> STANDARD").select("TABLE_NAME", "COLUMN_NAME", "VALUE", "STANDARD", "ROWS")


def with_standards(table: DataFrame, name: str, variants: DataFrame) -> DataFrame:
    """The table with each variant replaced by its standard; all rows and other columns stay."""
    own = variants.where(F.col("TABLE_NAME") == name)
    present = {r.COLUMN_NAME: r["count"] for r in own.groupBy("COLUMN_NAME").count().collect()}
    for column, number in present.items():
        mapping = own.where(F.col("COLUMN_NAME") == column).select(F.col("VALUE").alias(column), F.col("STANDARD").alias("_standard"))
        table = table.join(F.broadcast(mapping) if number <= MOST_SENT else mapping, column, "left").withColumn(
            column, F.coalesce("_standard", column)).drop("_standard")
    return table


def harmonise_codes(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table in standard spelling to ``<root>/<name>``, replacing an earlier one, and return what was replaced."""
    variants = stage(variant_spellings(tables), "variants")
    for name, table in tables.items():
        with_standards(table, name, variants).select(*table.columns).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")
    return variants


def _spellings_sql(name: str, columns: Sequence[str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS t, '{c}' AS c, {c} AS v FROM {name}" for c in columns)


def harmonise_codes_sql(columns: Mapping[str, Sequence[str]]) -> str:
    """DuckDB query for the replaced spellings, given the columns of each table."""
    return rf"""
WITH s AS ({" UNION ALL ".join(_spellings_sql(name, code_columns(own)) for name, own in columns.items())}),
     n AS (SELECT t, c, v, COUNT(*) AS n, regexp_replace(upper(v), '[\s\p{{Z}}\x{{85}}.]', '', 'g') AS k FROM s WHERE v IS NOT NULL GROUP BY t, c, v),
     r AS (SELECT *, first_value(v) OVER (PARTITION BY t, c, k ORDER BY n DESC, v) AS best FROM n)
SELECT t AS TABLE_NAME, c AS COLUMN_NAME, v AS VALUE, best AS STANDARD, n AS ROWS FROM r WHERE v <> best"""
