"""Reports and joins stay exact when one crash holds a third of every table.

The input is derived from the sf0.001 tables with Spark: a third of the rows
of each table (picked by a hash of the whole row) are moved to one crash id,
made up for this test.  Results are compared with the plain-join SQL in
DuckDB over the same derived tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from roadstats.operators import groups_without, skew_join
from roadstats.plans.quality import repeated_rows
from tests.conftest import TABLES, canon, duck
from tests.rows import persons, units

HOT = "99999999"


@pytest.fixture(scope="module")
def skewed(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/skewed"
    for t in TABLES:
        df = spark.read.parquet(f"{sf0001}/{t}.parquet")
        moved = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
        df.withColumn("CRASH_ID", F.when(moved, F.lit(HOT)).otherwise(F.col("CRASH_ID"))) \
          .write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder


def test_salted_pair_join_exact_under_a_hot_crash(spark, skewed):
    units = spark.read.parquet(f"{skewed}/units.parquet").select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID")
    damages = spark.read.parquet(f"{skewed}/damages.parquet").select("CRASH_ID", "DAMAGED_PROPERTY")
    pairs = skew_join(units, damages, "CRASH_ID", portion=50)
    got = pairs.groupBy("CRASH_ID", "VEH_MAKE_ID", "DAMAGED_PROPERTY").count()
    sql = """SELECT u.CRASH_ID, u.VEH_MAKE_ID, d.DAMAGED_PROPERTY, COUNT(*) FROM units u
             JOIN damages d ON u.CRASH_ID = d.CRASH_ID GROUP BY 1, 2, 3"""
    assert canon(got.collect()) == canon(duck(skewed).execute(sql).fetchall())


def test_rows_of_a_hot_crash_are_matched_by_many_tasks(spark, scratch_dir):
    crash = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id").cast("string"))
    rows = spark.range(300_000).select(crash.alias("CRASH_ID"), F.when(F.col("id") % 7 == 1, "FEMALE").alias("PRSN_GNDR_ID"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    rows = rows.where("CRASH_ID <> '99999999' OR PRSN_GNDR_ID IS NULL")
    rows.repartition(16).write.parquet(f"{scratch_dir}/hot-persons")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        kept = groups_without(spark.read.parquet(f"{scratch_dir}/hot-persons"), "CRASH_ID", F.col("PRSN_GNDR_ID") == "FEMALE")
        tasks = [r["count"] for r in kept.groupBy(F.spark_partition_id()).agg(F.count("note").alias("count")).collect()]
    finally:
        for key in settings:
            spark.conf.unset(key)
    hot = sum(1 for i in range(0, 300_000, 3) if i % 7 != 1)
    assert sum(tasks) == hot + sum(1 for i in range(300_000) if i % 3 and i % 7 != 1)
    assert max(tasks) < hot / 3


def test_a_hot_crash_is_spread_without_help_from_adaptive_execution(spark, monkeypatch):
    monkeypatch.setattr("roadstats.operators.joins.CROWD", 1_000)
    crash = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id").cast("string"))
    rows = spark.range(30_000).select(crash.alias("CRASH_ID"), F.when(F.col("id") % 3 == 1, "FEMALE").alias("PRSN_GNDR_ID"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        kept = groups_without(rows, "CRASH_ID", F.col("PRSN_GNDR_ID") == "FEMALE")
        hot = [r["count"] for r in kept.where(F.col("CRASH_ID") == HOT).groupBy(F.spark_partition_id()).count().collect()]
        assert kept.count() == 20_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(hot) == 10_000 and max(hot) < 5_000
