"""Report 7 kept current while unit and person files arrive in any order.

The report counts pairs of units and persons of the same crash, so a late person
pairs with every unit that came before, and the other way round.  Each batch stores
how many units of each body style and persons of each ethnicity it brought per
crash.  For the crashes in a batch, the product of all counts so far, less that of
the counts before, tells how much each pair count grows; added to the totals
published last, this gives the current report.  Nothing expires, since rows of a
crash may arrive at any time.

Rows are counted before they are moved, so a crash that holds a large part of a
batch sends a few counts.  A batch reads the counts of those before it, not their rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.operators import exact_product
from roadstats.plans.reports import CRASH, STYLE, TOP_ETHNICITY_PER_BODY_STYLE_SQL
from roadstats.streaming.reports import latest_batch

ETHNICITY = "PRSN_ETHNICITY_ID"
# After every input file has been read, the stream equals the batch report.
TOP_ETHNICITY_PER_BODY_STYLE_STREAMING_SQL = TOP_ETHNICITY_PER_BODY_STYLE_SQL

_COUNTS = f"{CRASH} string, of_unit boolean, value string, n bigint, batch bigint"


def ethnicity_pair_changes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The new rows of two streams that change pair counts: their crash, and the body style or ethnicity as ``value``."""
    arrived = units.select(CRASH, F.lit(True).alias("of_unit"), F.col(STYLE).alias("value")).unionByName(
        persons.select(CRASH, F.lit(False).alias("of_unit"), F.col(ETHNICITY).alias("value")))
    return arrived.where(F.col(CRASH).isNotNull())


def _growth(counts: DataFrame, batch_id: int) -> DataFrame:
    """How much the batch adds to each pair count, from the counts of all batches up to it."""
    touched = counts.where(F.col("batch") == batch_id).select(CRASH).distinct()
    before = F.when(F.col("batch") < batch_id, F.col("n")).otherwise(0)
    summed = counts.join(touched, CRASH, "left_semi").groupBy(CRASH, "of_unit", "value").agg(F.sum("n").alias("now"), F.sum(before).alias("before"))
    units, persons = (summed.where(F.col("of_unit") == of_unit).select(CRASH, F.col("value").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("now", "before")])
                      for of_unit, name in ((True, STYLE), (False, ETHNICITY)))
    grown = exact_product(f"now_{STYLE}", f"now_{ETHNICITY}") - exact_product(f"before_{STYLE}", f"before_{ETHNICITY}")
    return units.join(persons, CRASH).select(STYLE, ETHNICITY, grown.cast("decimal(38,0)").alias("PAIRS")).where("PAIRS > 0")


def publish_pair_totals(output: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing all pair totals so far to ``<output>/batch=<id>``, the report's rows marked ``LEADS``.

    The batch's counts per crash go to ``<output>/arrived/batch=<id>``.  A batch that
    is run again starts from the one before it, so nothing counts twice.
    """
    arrived = f"{output.rstrip('/')}/arrived"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.groupBy(CRASH, "of_unit", "value").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")
        totals = _growth(spark.read.schema(_COUNTS).parquet(arrived).where(F.col("batch") <= batch_id), batch_id)
        try:
            totals = totals.unionByName(latest_batch(spark, output, before=batch_id).drop("LEADS"))
        except FileNotFoundError:
            pass
        summed = totals.groupBy(STYLE, ETHNICITY).agg(F.sum("PAIRS").cast("decimal(38,0)").alias("PAIRS"))
        # One row per style and ethnicity is left, so a style's rows are few.
        leads = F.col("PAIRS") == F.max("PAIRS").over(Window.partitionBy(STYLE))
        summed.withColumn("LEADS", leads).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return publish


def top_ethnicities(spark: SparkSession, output: str) -> DataFrame:
    """Report 7 as last published by ``publish_pair_totals``."""
    return latest_batch(spark, output).where("LEADS").select(STYLE, ETHNICITY)
