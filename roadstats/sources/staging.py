"""Materialising an intermediate result once, on shared storage.

A staged table is written as Parquet to a fresh folder under the cluster's
shared folder and read back.  Everything downstream reads the files, so the
plan that produced them runs exactly once, its lineage is cut, and a lost
executor costs a re-read rather than a recomputation.  Parquet keeps every
value exactly, including surrounding spaces that a CSV copy would trim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstats.tables import scratch_path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return the table read back from it."""
    spark = df.sparkSession
    target = scratch_path(spark, purpose)
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)
