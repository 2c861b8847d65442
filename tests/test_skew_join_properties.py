"""Joins made for hot keys equal nested loops for random tables, keys and portion sizes."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from roadstats.operators import matched, skew_join, unmatched
from tests.conftest import canon

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot"]))
rows = st.lists(st.tuples(keys, st.sampled_from(["x", "y", "z"])), max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows, rows, st.integers(min_value=1, max_value=30))
def test_joins_equal_nested_loops(spark, left_rows, right_rows, portion):
    left = spark.createDataFrame(left_rows, "k string, a string")
    right = spark.createDataFrame(right_rows, "k string, b string")
    pairs = [(k, a, b) for k, a in left_rows for other, b in right_rows if k is not None and k == other]
    assert canon(skew_join(left, right, "k", portion=portion).select("k", "a", "b").collect()) == canon(pairs)
    known = {k for k, _ in right_rows} - {None}
    assert canon(matched(left, right, "k").collect()) == canon([r for r in left_rows if r[0] in known])
    assert canon(unmatched(left, right, "k").collect()) == canon([r for r in left_rows if r[0] not in known])


def test_two_keys_must_both_match(spark):
    left = spark.createDataFrame([("1", "1"), ("1", "2"), ("1", None), (None, "1")], "a string, b string")
    right = spark.createDataFrame([("1", "1"), ("2", "2"), ("1", None)], "a string, b string")
    assert canon(unmatched(left, right, "a", "b").collect()) == canon([("1", "2"), ("1", None), (None, "1")])
    assert canon(matched(left, right, "a", "b").collect()) == [("1", "1")]
