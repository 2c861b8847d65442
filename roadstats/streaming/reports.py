"""Reports kept current while input files keep arriving.

Each job reads a folder of table files as a file stream with the fixed
all-text schema, maintains its result with Spark's state store, and publishes
the result of every micro-batch to ``<output>/batch=<id>`` through
``foreachBatch``.  Progress (which files were read, and the aggregation
state) lives in the checkpoint folder, which must be on shared storage: a
restarted job resumes from it, so no file is skipped or counted twice, and a
re-run batch overwrites its own output folder, so publishing is idempotent.

No watermark is set anywhere: rows of a crash may arrive arbitrarily late
and are never dropped.  The state is therefore one row per make (casualty
totals), one row in all (male fatalities), or one row per crash that has a
row passing one of two tests (reports 4 and 9).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.plans.reports import (
    CASUALTY_TOTALS_SQL,
    INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL,
    LICENSED_HIT_AND_RUN_COUNT_SQL,
    MALE_FATALITY_COUNT_SQL,
    VALID_LICENCES,
    casualty_totals,
    male_fatality_count,
    severe_insured_test,
)
from roadstats.sources.files import text_schema

# After every input file has been read, the streams equal the batch reports.
MALE_FATALITY_COUNT_STREAMING_SQL = MALE_FATALITY_COUNT_SQL
MAKES_CASUALTY_TOTALS_STREAMING_SQL = CASUALTY_TOTALS_SQL
LICENSED_HIT_AND_RUN_STREAMING_SQL = LICENSED_HIT_AND_RUN_COUNT_SQL
INSURED_SEVERE_NO_PROPERTY_DAMAGE_STREAMING_SQL = INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL

# Input files older than this are still read: arrival time never filters rows.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, source: str, columns: list[str], fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the files matching ``source`` (a folder or a glob) with nullable text columns."""
    reader = spark.readStream.format(fmt).schema(text_schema(columns)).option("maxFileAge", MAX_FILE_AGE)
    if fmt == "csv":
        reader = reader.option("header", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def publish_batches(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch result to ``<output>/batch=<id>``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return publish


def start(result: DataFrame, output: str, checkpoint: str, mode: str = "complete",
          available_now: bool = True, publish: Callable[[DataFrame, int], None] | None = None,
          interval: str = "30 seconds") -> StreamingQuery:
    """Start a streaming query that publishes ``result`` per batch.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running and looks for new files every ``interval``.
    """
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(publish or publish_batches(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_batch(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The most recently published complete result under ``output``, or the last one ``before`` a batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        raise FileNotFoundError(f"no published batch under {output}")
    return spark.read.parquet(f"{output.rstrip('/')}/batch={max(ids)}")


# ------------------------------------------------------------ report 1, live

def male_fatality_stream(persons: DataFrame) -> DataFrame:
    """Report 1 over a stream of person rows: a one-row running count (complete mode)."""
    return male_fatality_count(persons)


# ----------------------------------------------------- report 6 totals, live

def casualty_totals_stream(units: DataFrame) -> DataFrame:
    """Per-make casualty totals over a stream of unit rows (complete mode; one state row per make)."""
    return casualty_totals(units)


# ----------------------------------------------- crashes meeting two tests

def crash_flags(first: DataFrame, first_test: Column, second: DataFrame, second_test: Column) -> DataFrame:
    """Per crash, whether a row passing each test has arrived in its stream (update mode).

    Both streams are reduced to flag rows and unioned, so rows of a crash may
    arrive in either table first; the per-crash maxima (``FIRST``,
    ``SECOND``) live in the state store and are partially aggregated before
    each shuffle, so a crash with many rows sends few of them.
    """
    known = F.col("CRASH_ID").isNotNull()
    a = first.where(known & first_test).select("CRASH_ID", F.lit(True).alias("_a"), F.lit(False).alias("_b"))
    b = second.where(known & second_test).select("CRASH_ID", F.lit(False).alias("_a"), F.lit(True).alias("_b"))
    return a.unionByName(b).groupBy("CRASH_ID").agg(F.max("_a").alias("FIRST"), F.max("_b").alias("SECOND"))


def publish_qualified(output: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing the crashes that now meet both tests, one folder per batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        done = batch.where(F.col("FIRST") & F.col("SECOND")).select("CRASH_ID")
        done.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return publish


def qualified_crashes(spark: SparkSession, output: str) -> DataFrame:
    """Distinct crashes published so far by ``publish_qualified``."""
    return spark.read.schema("CRASH_ID string").parquet(f"{output.rstrip('/')}/batch=*").distinct()


# ------------------------------------------------------------ report 4, live

def licensed_hit_and_run_flags(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash: a hit-and-run unit has arrived (``FIRST``), a validly licensed person has (``SECOND``)."""
    return crash_flags(units, F.col("VEH_HNR_FL") == "Y", persons, F.col("DRVR_LIC_TYPE_ID").isin(*VALID_LICENCES))


def qualified_count(spark: SparkSession, output: str) -> DataFrame:
    """Report 4's count so far: distinct crashes published by ``publish_qualified``."""
    return qualified_crashes(spark, output).agg(F.count(F.lit(1)).alias("NO_OF_VEHICLES"))


# ------------------------------------------------------------ report 9, live

def insured_severe_flags(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash: a ``'NONE'`` property note has arrived (``FIRST``), an insured unit damaged above 4 has (``SECOND``)."""
    return crash_flags(damages, F.col("DAMAGED_PROPERTY") == "NONE", units, severe_insured_test())
