"""Group-level tests and cross-tabs.

``groups_without`` keeps the rows of groups in which no row passes a test;
``pivot_count``
cross-tabulates listed values per group with one partially aggregated
group-by instead of Spark's two-shuffle pivot.  ``dealt_out`` keeps the groups that
one task holds in memory few, however large the table is.  ``distinct_rows`` takes
repeated rows once without moving the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.operators.joins import unmatched
from roadstats.tables import scratch_path

# Rows that one task should group, and those that it groups at most.
ROWS_AT_ONCE, MOST_ROWS = 250_000, 1_000_000
# Spark writes up to this many parts without holding rows in memory.
UNHELD_PARTS = 200
# Most 64-bit words that mark the hashes of repeated rows; every task is sent all of them.
MARK_WORDS = 1 << 20


def dealt_out(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """``df`` in parts of bounded size, rows with equal ``keys`` together; ``count`` is its number of rows.

    Well compressed files and shuffles have so many rows in one part that grouping
    them takes gigabytes.  Parts made here aren't merged again at run time.
    """
    return df.repartition(max(1, min(UNHELD_PARTS, -(-count // ROWS_AT_ONCE)), -(-count // MOST_ROWS)), *keys)


def with_repeats(df: DataFrame, count: int, test: Column | None = None, words: int = MARK_WORDS) -> DataFrame:
    """``df`` with ``_repeated``: false only for rows that occur once or fail ``test``; ``count`` is its number of rows.

    Only hashes are moved.  Those that occur again are marked in a table of bounded
    size; with more repeats than it can tell apart, more rows count as repeated.
    """
    own = F.xxhash64(*df.columns)
    hashed = df.withColumn("_hash", own if test is None else F.when(test, own))
    word, bit = F.pmod("_hash", F.lit(words)), F.shiftrightunsigned("_hash", 58).cast("int")
    repeated = (dealt_out(hashed.select("_hash").where("_hash IS NOT NULL"), count, "_hash")
                .groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"))
    marks = repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    return (hashed.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
            .select(*df.columns, F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False)).alias("_repeated")))


def distinct_rows(df: DataFrame, count: int, test: Column) -> DataFrame:
    """``df``, stored, with those of its rows that pass ``test`` taken once; ``count`` is its number of rows.

    Only rows that may be repeated are shuffled and compared.
    """
    spark, target = df.sparkSession, scratch_path(df.sparkSession, "distinct-rows")
    marked = with_repeats(df, count, test)
    marked.write.parquet(target)
    stored = spark.read.schema(marked.schema).parquet(target)
    again = stored.where("_repeated").select(*df.columns).distinct()
    again.withColumn("_repeated", F.lit(False)).write.mode("append").parquet(target)
    return spark.read.schema(marked.schema).parquet(target).where("NOT _repeated").select(*df.columns)


def pivot_count(df: DataFrame, group: str, column: str, values: Sequence[str], fill_zero: bool = False) -> DataFrame:
    """One row per distinct ``group`` (NULL included) and one count column per listed value.

    A count with no matching row is NULL, or 0 with ``fill_zero``; matching is
    exact.  Groups whose rows hold only unlisted values still get a row.
    """
    cells = []
    for v in values:
        hits = F.sum(F.when(F.col(column) == F.lit(v), F.lit(1).cast("bigint")))
        cells.append((F.coalesce(hits, F.lit(0).cast("bigint")) if fill_zero else hits).alias(v))
    return df.groupBy(group).agg(*cells)


def groups_having(df: DataFrame, group: str, test: Column) -> DataFrame:
    """Distinct non-NULL ``group`` values having at least one row that passes ``test``."""
    return df.where(F.col(group).isNotNull() & test).select(group).distinct()


def groups_without(df: DataFrame, group: str, test: Column) -> DataFrame:
    """Rows (all columns, repeats kept) of non-NULL groups in which no row passes ``test``.

    The list of failing groups is stored before rows are matched against it, so
    that a group holding a large share of the rows is spread over many tasks.
    """
    return unmatched(df.where(F.col(group).isNotNull()), groups_having(df, group, test), group)
