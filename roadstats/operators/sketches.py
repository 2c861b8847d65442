"""Approximate distinct counts that stay cheap at full scale.

Exact distinct counts shuffle every key; sketches aggregate per partition and
merge small fixed-size summaries instead.  Merging is done in two levels:
keys are first split into hash buckets, each bucket's partial sketches are
merged by its own task, and only one sketch per bucket reaches the final
merge.  A group holding a large share of the rows (one licence state, one
global count) is therefore merged by many tasks, never by one task reading a
sketch from every input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog registers: relative standard error about 0.8%,
# so a 5% bound sits at six standard errors; 16 KB per sketch at most.
HLL_LG_K = 14

# log2 of the theta sketch's nominal entries.  Sets smaller than 2^18 are
# counted exactly; larger ones are sampled uniformly by hash, and the error
# of an intersection shrinks with the square root of its size (about 0.6% for
# an intersection holding a tenth of the union).  2 MB per sketch at most.
THETA_LG_ENTRIES = 18

# Hash buckets of the first merge level.
MERGE_BUCKETS = 32


def _bucket(c: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).alias("_bucket")


def approx_distinct_per_group(df: DataFrame, group: str, value: str, alias: str,
                              lg_k: int = HLL_LG_K, buckets: int = MERGE_BUCKETS) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (NULL a group) as a double.

    A group whose values are all NULL gets exactly 0.
    """
    per_bucket = df.groupBy(group, _bucket(F.col(value), buckets)).agg(
        F.hll_sketch_agg(value, lg_k).alias("_sketch"))
    merged = per_bucket.groupBy(group).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select(group, F.hll_sketch_estimate("_sketch").cast("double").alias(alias))


def approx_common_keys(a: DataFrame, b: DataFrame, key: str, alias: str,
                       lg_entries: int = THETA_LG_ENTRIES, buckets: int = MERGE_BUCKETS) -> DataFrame:
    """Estimated number of distinct non-NULL keys present in both ``a`` and ``b``.

    Both sides are summarised together by a theta sketch each, merged per
    hash bucket and then across buckets; the two final sketches are
    intersected and estimated.  No row is shuffled by key.
    """
    tagged = a.select(F.col(key).alias("_k"), F.lit(True).alias("_in_a")).unionByName(
        b.select(F.col(key).alias("_k"), F.lit(False).alias("_in_a"))
    ).where(F.col("_k").isNotNull())
    per_bucket = tagged.groupBy(_bucket(F.col("_k"), buckets)).agg(
        F.theta_sketch_agg(F.when(F.col("_in_a"), F.col("_k")), lg_entries).alias("_a"),
        F.theta_sketch_agg(F.when(~F.col("_in_a"), F.col("_k")), lg_entries).alias("_b"),
    )
    merged = per_bucket.agg(
        F.theta_union_agg("_a", lg_entries).alias("_a"),
        F.theta_union_agg("_b", lg_entries).alias("_b"),
    )
    both = F.theta_intersection(F.col("_a"), F.col("_b"))
    estimate = F.coalesce(F.theta_sketch_estimate(both).cast("double"), F.lit(0.0))
    return merged.select(estimate.alias(alias))
