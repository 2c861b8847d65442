"""Reusable relational operators behind the reports."""

from roadstats.operators.groups import groups_having, groups_without, pivot_count
from roadstats.operators.joins import counted_pairs, matched, semi_join_small, skew_join, unmatched
from roadstats.operators.pairs import exact_product, pair_count, per_crash, weighted_pairs, with_long
from roadstats.operators.ranking import arg_max, leaders_per_group, number_rows, rank_slice, top_k
from roadstats.operators.sketches import approx_common_keys, approx_distinct_per_group

__all__ = [
    "approx_common_keys",
    "approx_distinct_per_group",
    "arg_max",
    "groups_having",
    "groups_without",
    "counted_pairs",
    "leaders_per_group",
    "matched",
    "number_rows",
    "pair_count",
    "per_crash",
    "pivot_count",
    "rank_slice",
    "semi_join_small",
    "skew_join",
    "top_k",
    "unmatched",
    "weighted_pairs",
    "exact_product",
    "with_long",
]
