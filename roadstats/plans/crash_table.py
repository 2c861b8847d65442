"""One row per crash, which the inputs lack, stored so that later analyses need no shuffle for it.

``crash_facts`` gathers from three tables what reports ask about a crash.
``store_crash_facts`` writes it as a table bucketed and sorted by ``CRASH_ID``: a
join or grouping by crash then reads it bucket by bucket, and only the other side
moves.  ``open_crash_facts`` finds it again in a new session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators import arg_max
from roadstats.operators.groups import dealt_out
from roadstats.plans.reports import CRASH, LICENCE, STATE, VALID_LICENCES

FLAGS = ("HIT_AND_RUN", "TWO_WHEELER", "FEMALE", "KILLED", "LICENSED", "ALCOHOL", "SPEEDING")
FACTS_SCHEMA = f"{CRASH} string, VEHICLES bigint, " + ", ".join(f"{flag} boolean" for flag in FLAGS)


def crash_facts(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash of ``units`` or ``persons``: its number of vehicles, and whether any row passes each test.

    Every table is reduced to flags, and units first to one row per vehicle.  They
    are combined before they are shuffled, so that a crash with very many rows
    sends few of them to the final grouping.  Vehicles are found in parts of bounded size.  Repeated rows change nothing.
    """
    def flags(rows: DataFrame, listed: bool, keys: tuple[str, ...] = (), **tests: Column) -> DataFrame:
        known, marks = rows.where(F.col(CRASH).isNotNull()), {name: F.coalesce(test, F.lit(False)) for name, test in tests.items()}
        if keys:
            found = dealt_out(known, rows.count(), CRASH, *keys).groupBy(CRASH, *keys).agg(*[F.max(mark).alias(name) for name, mark in marks.items()])
        else:
            found = known.select(CRASH, *[mark.alias(name) for name, mark in marks.items()])
        vehicle = F.col("UNIT_NBR").isNotNull().cast("bigint") if keys else F.lit(0).cast("bigint")
        return found.select(CRASH, F.lit(listed).alias("_listed"), vehicle.alias("VEHICLES"),
                            *[(F.col(name) if name in tests else F.lit(False)).alias(name) for name in FLAGS])

    of_units = flags(units, True, ("UNIT_NBR",), HIT_AND_RUN=F.col("VEH_HNR_FL") == "Y",
                     TWO_WHEELER=F.upper("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    of_persons = flags(persons, True, FEMALE=F.col("PRSN_GNDR_ID") == "FEMALE", KILLED=F.col("PRSN_INJRY_SEV_ID") == "KILLED",
                       LICENSED=F.col(LICENCE).isin(*VALID_LICENCES), ALCOHOL=F.col("PRSN_ALC_RSLT_ID") == "Positive")
    of_charges = flags(charges, False, SPEEDING=F.col("CHARGE").contains("SPEED"))
    gathered = of_units.unionByName(of_persons).unionByName(of_charges).groupBy(CRASH).agg(
        F.max("_listed").alias("_listed"), F.sum("VEHICLES").alias("VEHICLES"), *[F.max(flag).alias(flag) for flag in FLAGS])
    return gathered.where("_listed").drop("_listed")


CRASH_FACTS_SQL = """
WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM primary_person),
     u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS n, bool_or(VEH_HNR_FL = 'Y') AS h,
                  bool_or(upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%') AS w FROM units GROUP BY 1),
     p AS (SELECT CRASH_ID, bool_or(PRSN_GNDR_ID = 'FEMALE') AS f, bool_or(PRSN_INJRY_SEV_ID = 'KILLED') AS k,
                  bool_or(DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS l,
                  bool_or(PRSN_ALC_RSLT_ID = 'Positive') AS a FROM primary_person GROUP BY 1),
     c AS (SELECT DISTINCT CRASH_ID FROM charges WHERE contains(CHARGE, 'SPEED'))
SELECT i.CRASH_ID, CAST(COALESCE(n, 0) AS BIGINT) AS VEHICLES, COALESCE(h, FALSE) AS HIT_AND_RUN, COALESCE(w, FALSE) AS TWO_WHEELER,
       COALESCE(f, FALSE) AS FEMALE, COALESCE(k, FALSE) AS KILLED, COALESCE(l, FALSE) AS LICENSED, COALESCE(a, FALSE) AS ALCOHOL,
       c.CRASH_ID IS NOT NULL AS SPEEDING
FROM ids i LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c ON c.CRASH_ID = i.CRASH_ID
WHERE i.CRASH_ID IS NOT NULL
"""


def store_crash_facts(facts: DataFrame, path: str, table: str = "crash_facts", buckets: int | None = None) -> DataFrame:
    """Write the crash table to ``path`` as catalog table ``table``, replacing an earlier one, and return it.

    ``buckets`` should match the shuffle partitions of the analyses to come, which
    is the default; then the other side of a join is dealt into as many parts.
    """
    spark = facts.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (facts.repartition(buckets, CRASH).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, CRASH).sortBy(CRASH).saveAsTable(table))
    return spark.table(table)


def open_crash_facts(spark: SparkSession, path: str, buckets: int, table: str = "crash_facts") -> DataFrame:
    """The stored crash table in a session whose catalog doesn't know it yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({FACTS_SCHEMA}) USING parquet OPTIONS (path '{path}') "
              f"CLUSTERED BY ({CRASH}) SORTED BY ({CRASH}) INTO {buckets} BUCKETS")
    return spark.table(table)


def licensed_hit_and_run_count(facts: DataFrame) -> DataFrame:
    """Report 4 from the crash table: one scan, no join."""
    return facts.where("HIT_AND_RUN AND LICENSED").agg(F.count(F.lit(1)).alias("NO_OF_VEHICLES"))


def top_state_without_females(persons: DataFrame, facts: DataFrame) -> DataFrame:
    """Report 5 from the crash table: persons are counted per crash and state, and joined to it without moving it."""
    rows = persons.where(F.col(CRASH).isNotNull()).groupBy(CRASH, STATE).agg(F.count(F.lit(1)).alias("_rows"))
    counted = rows.join(facts.where("NOT FEMALE").select(CRASH), CRASH).groupBy(STATE).agg(F.sum("_rows").alias("accident_count"))
    return arg_max(counted, "accident_count", STATE)
