"""Report answers before and after the tables are repaired."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.operators import groups
from roadstats.plans import repair as X
from roadstats.tables import REQUIRED_COLUMNS, open_tables
from tests.conftest import canon
from tests.rows import charges, damages, persons, units


def test_changed_counts_appear_once_per_version(spark):
    dead = {"CRASH_ID": "1", "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "3"}
    bikes = [{"CRASH_ID": "1", "UNIT_NBR": str(i), "VEH_BODY_STYL_ID": s} for i, s in enumerate(["MOTORCYCLE", "MOTORCYCLE", "M OTORCYCLE"])]
    raw = {"primary_person": persons(spark, dead, dead, {**dead, "CRASH_ID": "1.0"}, {**dead, "CRASH_ID": "none"}),
           "units": units(spark, *bikes), "charges": charges(spark), "damages": damages(spark)}
    repaired = X.repaired_tables(raw)
    assert repaired["primary_person"].count() == 1
    assert canon(X.report_changes(raw, repaired).collect()) == canon([
        (1, None, None, 4, "raw"), (1, None, None, 1, "repaired"), (2, None, None, 2, "raw"), (2, None, None, 3, "repaired"),
        # Report 5 counts the persons without a licence state; report 7 has a row per spelling of a body style.
        (5, None, None, 4, "raw"), (5, None, None, 1, "repaired"), (7, "M OTORCYCLE", None, None, "raw")])


def test_repaired_tables_have_no_changes(spark, odd):
    repaired = X.repaired_tables(open_tables(spark, odd, tuple(REQUIRED_COLUMNS)))
    assert X.report_changes(repaired, X.repaired_tables(repaired)).collect() == []
    assert jobs.report_changes_after_repair(spark, odd).count() > 0


def test_only_repeated_rows_are_compared_in_full(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, NULL, 'x') AS name")
    both = rows.unionAll(rows.where("id < 10"))

    def repeated(**options):
        return {r.id for r in groups.with_repeats(both, 1010, **options).where("_repeated").collect()}

    assert repeated() == set(range(10))
    assert repeated(test=F.col("id") < 5) == set(range(5))
    assert repeated(words=1) > set(range(10))
    assert canon(groups.distinct_rows(both, 1010, F.col("id") < 5).collect()) == canon(
        rows.unionAll(rows.where("id BETWEEN 5 AND 9")).collect())
