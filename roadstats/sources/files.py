"""Reading input tables.

CSV inputs are read the way the reports expect them: the header gives the
column names and every column stays nullable text (no type inference, no
``nullValue`` mapping, so ``'NA'`` is text and only an empty field is NULL).
Any other Spark format goes through the same loader unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadstats.tables import INPUT_TABLES


class MissingInputError(FileNotFoundError):
    """An input table has no location or nothing at its location."""


def csv_scan(spark: SparkSession, path: str, header: bool = True, schema: StructType | None = None,
             line_breaks: bool = False) -> DataFrame:
    """Read a CSV file or folder as nullable text columns named by its header.

    With ``schema`` the columns get those names and types instead.  With
    ``line_breaks`` quoted values may hold line breaks; each file is then read
    by one task, since it can't be split at its lines.
    """
    reader = spark.read.option("header", header).option("inferSchema", False).option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def format_scan(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read a table in any Spark format (``parquet``, ``orc``, ``json``, ...) as stored."""
    return spark.read.format(fmt).load(path)


FORMAT_SCAN_SQL = "SELECT CRASH_ID, DAMAGED_PROPERTY FROM damages"


def load_table(spark: SparkSession, path: str, fmt: str = "csv", table: str | None = None, header: bool = True) -> DataFrame:
    """Open one input table as text columns; a missing location is an error naming the table.

    The columns are those found now, also if the location held others before.
    Columns stored with another type are cast to text.
    """
    try:
        df = csv_scan(spark, path, header=header) if fmt == "csv" else format_scan(spark, path, fmt)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input table {table or path!r} not found at {path}") from exc
        raise
    return as_text(df)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as nullable text, as the reports expect; text columns pass through untouched."""
    if all(isinstance(f.dataType, StringType) for f in df.schema.fields):
        return df
    return df.select([
        F.col(f"`{f.name}`") if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`").cast("string").alias(f.name)
        for f in df.schema.fields
    ])


def load_dataset(spark: SparkSession, locations: Mapping[str, str], fmt: str = "csv",
                 names: tuple[str, ...] = INPUT_TABLES) -> dict[str, DataFrame]:
    """Bind each input name to its location and open it lazily."""
    tables = {}
    for name in names:
        if name not in locations or not locations[name]:
            raise MissingInputError(f"no location given for input table {name!r}")
        tables[name] = load_table(spark, locations[name], fmt=fmt, table=name)
    return tables


def text_schema(columns: list[str]) -> StructType:
    """A schema of nullable text columns with the given names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``TABLE_NAME`` and ``ROW_COUNT``, all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
