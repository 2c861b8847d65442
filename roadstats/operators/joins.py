"""Joins that survive a hot key.

One placeholder crash can hold a large share of every table, and its pairs
far outnumber its rows.  ``skew_join`` therefore never moves pairs.  It joins each
side's distinct rows with their counts, and deals the rows of a key with very many
pairs out in blocks: every block of one side meets every block of the other in a
group of its own, so the pairs of one crash, and even the repeats of one pair, are
made by many tasks, while the rows moved grow only with the input.

``matched`` and ``unmatched`` return no more rows than they read.  They deal the rows
of a key that very many rows have out in blocks, too, and give every block the key.
The list of keys, which is the result of an aggregation, is stored first, so that
adaptive execution can split what is still uneven.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

# Most repeats of one pair that are produced together.
PORTION = 10_000
# Blocks that each side of a key with very many pairs is dealt out in.
BLOCKS = 32
# Rows of one key that are matched together.
CROWD = 100_000


def _pieces(side: DataFrame, key: str, most: int, count: str) -> DataFrame:
    """Distinct rows with how often they occur; a row found more than ``most`` times gives several pieces."""
    counted = side.where(F.col(key).isNotNull()).groupBy(*side.columns).agg(F.count(F.lit(1)).alias("_all"))
    dealt = counted.withColumn("_done", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_all") - 1, F.lit(most).cast("bigint"))))
    block = F.pmod(F.xxhash64(*side.columns, "_done"), F.lit(BLOCKS)).cast("int")
    return dealt.select(*side.columns, F.least(F.lit(most), F.col("_all") - F.col("_done")).cast("int").alias(count), block.alias("_block"))


def _wide_keys(left: DataFrame, right: DataFrame, key: str, pairs: int) -> DataFrame:
    """Keys with more than ``pairs`` pairs, stored, since both sides are joined to them."""
    lefts, rights = (side.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))
                     for side, name in ((left, "_lefts"), (right, "_rights")))
    return stage(lefts.join(rights, key).where(F.col("_lefts") * F.col("_rights") > pairs).select(key, F.lit(True).alias("_wide")), "wide-keys")


def counted_pairs(left: DataFrame, right: DataFrame, key: str, portion: int = PORTION) -> DataFrame:
    """Distinct pairs of an inner join in portions: ``_repeats`` tells how often a portion's pair occurs.

    A pair found more than ``portion`` times gives several rows.  Repeated
    rows are combined before the shuffle.
    """
    most = math.isqrt(portion)
    wide = _wide_keys(left, right, key, 100 * portion)
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = F.sequence(F.lit(0), F.lit(BLOCKS - 1))

    def dealt(side: DataFrame, count: str, own: str, other: str) -> DataFrame:
        # Rows of other keys stay in block 0.  A fixed number of tasks, since few bytes can make very many pairs.
        rows = _pieces(side, key, most, count).join(wide, key, "left")
        return (rows.withColumn(own, F.when(F.col("_wide"), F.col("_block")).otherwise(0))
                .withColumn(other, F.explode(F.when(F.col("_wide"), every).otherwise(F.array(F.lit(0)))))
                .drop("_wide", "_block").repartition(tasks, key, "_low", "_high"))

    pairs = dealt(left, "_lefts", "_low", "_high").join(dealt(right, "_rights", "_high", "_low"), [key, "_low", "_high"])
    return pairs.withColumn("_repeats", F.col("_lefts") * F.col("_rights")).drop("_lefts", "_rights", "_low", "_high")


def skew_join(left: DataFrame, right: DataFrame, key: str, portion: int = PORTION) -> DataFrame:
    """Inner equi-join on ``key`` (NULL never matches) whose hot keys spread over many tasks."""
    dealt = counted_pairs(left, right, key, portion)
    return dealt.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).drop("_repeat", "_repeats")


def _stored_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stage(rows.select(*keys).dropna().distinct(), "keys")


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, crowd: int) -> DataFrame:
    """Semi or anti join in which a key of more than ``crowd`` rows of ``left`` is spread over blocks."""
    # At most one key for every ``crowd`` rows, so the list is small beside the table.
    crowded = stage(left.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > crowd)
                    .select(*keys, F.lit(True).alias("_crowded")), "crowded-keys")
    block = F.when(F.col("_crowded"), F.pmod(F.monotonically_increasing_id(), F.lit(BLOCKS)).cast("int")).otherwise(0)
    every = F.explode(F.when(F.col("_crowded"), F.sequence(F.lit(0), F.lit(BLOCKS - 1))).otherwise(F.array(F.lit(0))))
    rows, known = (side.join(F.broadcast(crowded), list(keys), "left").withColumn("_block", place).drop("_crowded")
                   for side, place in ((left, block), (_stored_keys(right, keys), every)))
    return rows.join(known, [*keys, "_block"], how).select(*left.columns)


def matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``left`` that share all ``keys`` with a row of ``right``; NULL matches nothing."""
    return _join_keys(left, right, keys, "left_semi", CROWD)


def unmatched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``left`` that share all ``keys`` with no row of ``right``, those with a NULL key included."""
    return _join_keys(left, right, keys, "left_anti", CROWD)


def semi_join_small(df: DataFrame, small: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join against a table whose size is bounded by construction (a top-N list).

    The small side is broadcast; NULL keys on either side never match.
    """
    return df.join(F.broadcast(small), key, how)
