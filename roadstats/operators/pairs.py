"""Counting pairs and triples of rows that share a crash, without producing them.

Reports credit every person of a crash to every unit of the same crash, so a
plain join emits ``units x persons`` rows per crash; the placeholder crash
alone would emit tens of millions.  The count of pairs grouped by a unit-side
key is the sum over crashes of (unit rows with that key) x (matching person
rows), so each side is first reduced to one row per crash (and key) by a
partially aggregated group-by, and only those small per-crash tables are
joined.  Nothing is capped: the products are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRASH = "CRASH_ID"


def per_crash(df: DataFrame, keys: Sequence[str] = (), weight: str = "_n", where: Column | None = None) -> DataFrame:
    """Row counts per (crash, keys), dropping NULL crashes, which join with nothing."""
    rows = df.where(F.col(CRASH).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(CRASH, *keys).agg(F.count(F.lit(1)).alias(weight))


def exact_product(*counts: str) -> Column:
    """Product of count columns with 38 digits: pairs of a hot crash outgrow 64 bits."""
    product = F.col(counts[0]).cast("decimal(38,0)")
    for name in counts[1:]:
        product = (product * F.col(name).cast("decimal(38,0)")).cast("decimal(38,0)")
    return product


def with_long(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with exact counts as bigint; a count beyond its range is NULL."""
    return df.withColumns({c: F.col(c).try_cast("bigint") for c in columns})


def weighted_pairs(sides: Sequence[DataFrame], weights: Sequence[str], group: Sequence[str], measure: str) -> DataFrame:
    """Join per-crash count tables on the crash and sum the product of their counts per ``group``.

    Each side must carry ``CRASH_ID`` and its weight column; grouping columns
    may come from any side.  The result has ``group`` and ``measure``
    (decimal(38,0), to rank by; ``with_long`` makes it a bigint).
    """
    joined = sides[0]
    for side in sides[1:]:
        joined = joined.join(side, CRASH)
    return joined.groupBy(*group).agg(F.sum(exact_product(*weights)).alias(measure))


def pair_count(left: DataFrame, right: DataFrame, group: Sequence[str], measure: str,
               left_keys: Sequence[str] = (), right_keys: Sequence[str] = (),
               left_where: Column | None = None, right_where: Column | None = None) -> DataFrame:
    """Number of (left row, right row) pairs of the same crash per ``group``.

    ``left_keys`` and ``right_keys`` are the grouping columns found on each
    side; the optional filters are applied to the raw rows before counting.
    """
    a = per_crash(left, left_keys, "_nl", left_where)
    b = per_crash(right, right_keys, "_nr", right_where)
    return weighted_pairs([a, b], ["_nl", "_nr"], group, measure)
