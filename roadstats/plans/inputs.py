"""Queries about the inputs themselves: binding, row counts, required columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from roadstats.sources.files import load_dataset, table_row_counts
from roadstats.tables import INPUT_TABLES, REQUIRED_COLUMNS


def dataset_load(spark: SparkSession, locations: Mapping[str, str], fmt: str = "csv") -> DataFrame:
    """Bind the six input names to their locations; one row per table with its row count.

    A missing location raises ``MissingInputError`` naming the table.
    """
    tables = load_dataset(spark, locations, fmt=fmt, names=INPUT_TABLES)
    return table_row_counts(tables)


def required_columns_check(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, required column): whether the table has exactly that column.

    Only the schemas are inspected, never the rows.
    """
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        present = set(tables[name].columns) if name in tables else set()
        rows.extend((name, column, column in present) for column in required)
    schema = StructType([
        StructField("TABLE_NAME", StringType(), False),
        StructField("COLUMN_NAME", StringType(), False),
        StructField("PRESENT", BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


DATASET_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS TABLE_NAME, CAST(COUNT(*) AS BIGINT) AS ROW_COUNT FROM {name}" for name in INPUT_TABLES
)

REQUIRED_COLUMNS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS TABLE_NAME, '{column}' AS COLUMN_NAME, "
    f"EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = '{name}' AND column_name = '{column}') AS PRESENT"
    for name, required in REQUIRED_COLUMNS.items()
    for column in required
)
