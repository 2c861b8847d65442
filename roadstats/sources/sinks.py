"""Writing report tables.

A report folder holds exactly one headed CSV data file.  The data is brought
to one partition with a shuffle (``repartition(1)``) rather than
``coalesce(1)``, so the stages that compute the report keep their parallelism
and only the final write runs as a single task.  Spark's CSV writer defaults
apply: values holding commas are quoted, NULL is an empty field, surrounding
spaces are trimmed, and an empty table still gets its header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.sources.files import csv_scan


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with one headed CSV file holding ``df``."""
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)


def read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Rows of a folder written by ``csv_sink``, typed like ``df``."""
    return csv_scan(spark, path, header=True, schema=df.schema, line_breaks=True)
