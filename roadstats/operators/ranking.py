"""Deterministic rankings: top-k, rank slices, arg-max, full numbering, per-group leaders.

Every ranking breaks ties on the key, ascending with NULL last, so a cut-off
never depends on row order.  Top-k and slices sort only what they keep
(Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
merge of k rows per partition), so no table is ever sorted or moved whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.sources.staging import stage


def _order(measure: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    first = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int, position: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller key, NULL last.

    With ``position`` set, a 1-based rank column of that name is added.  The
    numbering window runs over at most ``k`` rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order(measure, keys)
    top = df.orderBy(*order).limit(k)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def rank_slice(df: DataFrame, measure: str, keys: str | Sequence[str], lo: int, hi: int, position: str | None = None) -> DataFrame:
    """Rows at positions ``lo`` to ``hi`` (1-based, inclusive) of the descending ranking.

    Each row takes its own position; ties go to the smaller key, NULL last.
    Only the first ``hi`` rows are ever sorted together.
    """
    if lo < 1 or hi < lo:
        raise ValueError(f"invalid slice {lo}..{hi}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order(measure, keys)
    head = df.orderBy(*order).limit(hi)
    numbered = head.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    kept = numbered.where(F.col("_position") >= lo)
    if position is None:
        return kept.drop("_position")
    return kept.withColumnRenamed("_position", position)


def arg_max(df: DataFrame, measure: str, key: str) -> DataFrame:
    """The single row with the largest ``measure``; a tie goes to the smaller key, NULL last."""
    return top_k(df, measure, key, 1)


def number_rows(df: DataFrame, measure: str, keys: str | Sequence[str], position: str = "POSITION", kind: str = "int") -> DataFrame:
    """Number every row 1, 2, 3, ... by ``measure`` descending, ties by key, NULL last.

    Tables of more than two thousand million rows need ``kind="long"``.

    Unlike a window over the whole table, this keeps the work distributed:
    the rows are range-partitioned by the ordering and tagged with their
    partition and their index inside it, and that tagged table is staged
    once in the shared folder (so every later read sees the same tags, even
    though a recomputed range sort could draw other bounds).  Each partition
    counts its rows, and a row's position is the number of rows in earlier
    partitions plus its index in its own partition.  Only one count per
    partition is gathered, which is what gets broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ordered = (
        df.orderBy(*_order(measure, keys))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered = stage(ordered, "numbered")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_before")
    numbered = ordered.join(F.broadcast(offsets), "_part")
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast(kind)
    return numbered.withColumn(position, pos).drop("_part", "_row", "_first", "_before")


def leaders_per_group(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest of their ``group``, ties kept.

    The group maximum comes from a partial aggregation, and rows are matched
    back on (group, measure) with NULL-safe equality on the group, so a group
    with many rows is spread over as many tasks as its measure values rather
    than landing in one window partition.
    """
    best = df.groupBy(group).agg(F.max(measure).alias("_best"))
    cond = df[group].eqNullSafe(best[group]) & (df[measure] == best["_best"])
    return df.join(best, cond, "inner").select(df["*"])
