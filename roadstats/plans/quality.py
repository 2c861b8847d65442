"""Input quality: what the exact-match reports skip, repeated rows, and join fan-out.

The reports compare codes exactly, so case and space variants (``'Male'``,
``'FEMALE '``, ``'POSITIVE'``) silently drop out of them; repeated rows and
crashes shared by many rows inflate their pair counts.  These queries measure
both over whole tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators import top_k, with_long
from roadstats.operators.groups import dealt_out
from roadstats.plans.crash_joins import exact_row_counts
from roadstats.plans.reports import CAR_STYLES, DAMAGE_SENTINELS
from roadstats.tables import INPUT_TABLES

# Leading or trailing whitespace, Unicode spaces (such as no-break space) included.
EDGE_SPACE = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"

# The exact code tests the reports apply: (table, column, code).
CODE_TESTS = (
    ("primary_person", "PRSN_GNDR_ID", "MALE"),
    ("primary_person", "PRSN_GNDR_ID", "FEMALE"),
    ("primary_person", "PRSN_INJRY_SEV_ID", "KILLED"),
    ("primary_person", "PRSN_AIRBAG_ID", "NOT DEPLOYED"),
    ("primary_person", "DRVR_LIC_TYPE_ID", "DRIVER LICENSE"),
    ("primary_person", "DRVR_LIC_TYPE_ID", "COMMERCIAL DRIVER LIC."),
    ("primary_person", "PRSN_ALC_RSLT_ID", "Positive"),
    ("units", "VEH_HNR_FL", "Y"),
    ("units", "VEH_MAKE_ID", "NA"),
    ("damages", "DAMAGED_PROPERTY", "NONE"),
    *(("units", "VEH_BODY_STYL_ID", style) for style in CAR_STYLES),
    *(("units", scale, code) for scale in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID") for code in DAMAGE_SENTINELS),
)


def code_variant_misses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per exact code test: rows matching exactly, and rows matching only after trimming and upper-casing.

    One scan per table: every test on a table is a pair of conditional counts
    in a single global aggregation, whose one row is then unfolded into one
    row per test.
    """
    parts = []
    for name in dict.fromkeys(t for t, _, _ in CODE_TESTS):
        tests = [(c, v) for t, c, v in CODE_TESTS if t == name]
        cells = []
        for column, code in tests:
            exact = F.col(column) == F.lit(code)
            loose = F.upper(F.regexp_replace(F.col(column), EDGE_SPACE, "")) == F.lit(code.upper())
            cells.append(F.struct(
                F.lit(name).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"), F.lit(code).alias("CODE"),
                F.count(F.when(exact, 1)).alias("EXACT_ROWS"), F.count(F.when(loose & ~exact, 1)).alias("VARIANT_ROWS"),
            ))
        counts = tables[name].agg(F.array(*cells).alias("_tests"))
        parts.append(counts.select(F.explode("_tests").alias("_t")).select("_t.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CODE_VARIANT_MISSES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, '{v}' AS CODE, "
    f"CAST(COUNT(*) FILTER (WHERE {c} = '{v}') AS BIGINT) AS EXACT_ROWS, "
    f"CAST(COUNT(*) FILTER (WHERE upper(regexp_replace({c}, '{EDGE_SPACE}', '', 'g')) = '{v.upper()}' "
    f"AND {c} <> '{v}') AS BIGINT) AS VARIANT_ROWS "
    f"FROM {t}"
    for t, c, v in CODE_TESTS
)


def repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, and rows that exactly repeat an earlier one.

    Distinct rows are counted with a group-by over all columns, in parts of
    bounded size.
    """
    parts = []
    for name, df in tables.items():
        per_row = dealt_out(df, df.count(), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.sum("_n").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS"),
        ).select(F.lit(name).alias("TABLE_NAME"), F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"),
                 "DISTINCT_ROWS", (F.coalesce("ROWS", F.lit(0)) - F.col("DISTINCT_ROWS")).cast("bigint").alias("REPEATS")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows_sql(names: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS TABLE_NAME, CAST(COUNT(*) AS BIGINT) AS ROWS, "
        f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS BIGINT) AS DISTINCT_ROWS, "
        f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS BIGINT) AS REPEATS FROM {n}"
        for n in names
    )


REPEATED_ROWS_SQL = repeated_rows_sql(INPUT_TABLES)


def hot_crashes(persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` crashes with most unit-person pairs, with their row counts per table."""
    counts = exact_row_counts(persons, units, charges, damages)
    return with_long(top_k(counts, "UNIT_PERSON_PAIRS", "CRASH_ID", k, position="POSITION"), "UNIT_PERSON_PAIRS")


HOT_CRASHES_SQL = """
WITH ids AS (
  SELECT CRASH_ID, 'P' AS s FROM primary_person UNION ALL
  SELECT CRASH_ID, 'U' FROM units UNION ALL
  SELECT CRASH_ID, 'C' FROM charges UNION ALL
  SELECT CRASH_ID, 'D' FROM damages),
c AS (
  SELECT CRASH_ID,
         CAST(COUNT(*) FILTER (WHERE s = 'P') AS BIGINT) AS PERSONS,
         CAST(COUNT(*) FILTER (WHERE s = 'U') AS BIGINT) AS UNITS,
         CAST(COUNT(*) FILTER (WHERE s = 'C') AS BIGINT) AS CHARGES,
         CAST(COUNT(*) FILTER (WHERE s = 'D') AS BIGINT) AS DAMAGES,
         CAST(COUNT(*) FILTER (WHERE s = 'U') * COUNT(*) FILTER (WHERE s = 'P') AS BIGINT) AS UNIT_PERSON_PAIRS
  FROM ids WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID)
SELECT *, CAST(row_number() OVER (ORDER BY UNIT_PERSON_PAIRS DESC, CRASH_ID ASC NULLS LAST) AS INTEGER) AS POSITION
FROM c ORDER BY POSITION LIMIT 10
"""


# Rank accuracy of the pair-count quantiles: ranks are within 1/10,000 of the data.
FANOUT_ACCURACY = 10_000


def crash_fanout_profile(persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """How unit-person pairs spread over crashes: totals, the largest crash, and quantiles.

    One row: ``CRASHES`` (crash ids in any table), ``TOTAL_PAIRS``,
    ``MAX_PAIRS``, ``TOP_CRASH_SHARE`` (largest crash's share of all pairs,
    NULL without pairs) and ``P50_PAIRS``, ``P90_PAIRS``, ``P99_PAIRS``,
    approximate quantiles of pairs per crash whose ranks are within 1/10,000
    of exact.  This is what sizes salting and shuffle partitions for the
    crash joins; the quantile sketches merge in a bounded buffer.
    """
    per_crash = exact_row_counts(persons, units, charges, damages)
    pairs = F.col("UNIT_PERSON_PAIRS")
    quantiles = F.percentile_approx(pairs, [0.5, 0.9, 0.99], FANOUT_ACCURACY)
    summary = per_crash.agg(
        F.count(F.lit(1)).alias("CRASHES"),
        F.coalesce(F.sum(pairs), F.lit(0)).alias("TOTAL_PAIRS"),
        F.max(pairs).alias("MAX_PAIRS"),
        quantiles.alias("_q"),
    )
    share = F.when(F.col("TOTAL_PAIRS") > 0, F.col("MAX_PAIRS").cast("double") / F.col("TOTAL_PAIRS").cast("double"))
    profile = summary.select(
        "CRASHES", "TOTAL_PAIRS", "MAX_PAIRS", share.alias("TOP_CRASH_SHARE"),
        F.col("_q")[0].alias("P50_PAIRS"), F.col("_q")[1].alias("P90_PAIRS"), F.col("_q")[2].alias("P99_PAIRS"),
    )
    return with_long(profile, "TOTAL_PAIRS", "MAX_PAIRS", "P50_PAIRS", "P90_PAIRS", "P99_PAIRS")
