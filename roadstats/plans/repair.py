"""How far the raw extract misleads: report answers that change once the tables are repaired.

Repairing means one spelling per code, plain crash numbers, and repeated rows taken
once.  The ten reports then run over both versions of the tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadstats.plans.batch import REPORTS, build_report
from roadstats.plans.cleaning import CLEAN, STATE, routed_rows
from roadstats.plans.codes import variant_spellings, with_standards
from roadstats.sources.staging import stage


def repaired_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table in standard spelling, without repeated rows or rows that lack a usable crash number.

    Repairing a repaired table changes nothing.
    """
    variants = stage(variant_spellings(tables), "variants")
    return {name: routed_rows(with_standards(table, name, variants).select(*table.columns), table.count()).where(F.col(STATE) == CLEAN).drop(STATE)
            for name, table in tables.items()}


def report_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one shape: ``REPORT``, ``ITEM``, ``DETAIL`` (its first two texts) and ``NUMBER``."""
    def shaped(number: int) -> DataFrame:
        report = build_report(number, tables)
        texts = [f.name for f in report.schema if isinstance(f.dataType, StringType)]
        numbers = [f.name for f in report.schema if not isinstance(f.dataType, StringType)]
        item, detail = [F.col(c) for c in texts] + [F.lit(None).cast("string")] * (2 - len(texts))
        measure = F.col(numbers[0]) if numbers else F.lit(None)
        return report.select(F.lit(number).cast("int").alias("REPORT"), item.alias("ITEM"), detail.alias("DETAIL"),
                             measure.cast("long").alias("NUMBER"))

    return reduce(DataFrame.unionByName, map(shaped, REPORTS))


def report_changes(raw: Mapping[str, DataFrame], repaired: Mapping[str, DataFrame]) -> DataFrame:
    """The report rows that only one version of the tables gives, with ``FOUND_IN`` telling which.

    A count that changes gives two rows, one for each version.
    """
    rows = report_rows(raw).withColumn("FOUND_IN", F.lit("raw")).unionByName(
        report_rows(repaired).withColumn("FOUND_IN", F.lit("repaired")))
    first, last = F.min("FOUND_IN"), F.max("FOUND_IN")
    return (rows.groupBy("REPORT", "ITEM", "DETAIL", "NUMBER").agg(first.alias("FOUND_IN"), last.alias("_last"))
            .where("FOUND_IN = _last").drop("_last"))
