"""Reusable operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.functions import decimal_value, exact_total, first_digits, integer_above, integer_part, level_above
from roadstats.operators import (
    approx_common_keys,
    approx_distinct_per_group,
    counted_pairs,
    groups_without,
    leaders_per_group,
    number_rows,
    pair_count,
    pivot_count,
    rank_slice,
    skew_join,
    top_k,
    weighted_pairs,
    with_long,
)
from tests.conftest import canon, duck


def skewed_sides(spark):
    rng = random.Random(7)
    # One hot key holding most rows, some ordinary keys, NULL keys and exact repeats.
    left = [("hot", f"l{i}") for i in range(300)] + [(f"k{i % 9}", f"l{i}") for i in range(40)]
    left += [(None, "lnull"), ("k1", "dup"), ("k1", "dup")]
    right = [("hot", f"r{i}") for i in range(25)] + [(f"k{i % 5}", f"r{i}") for i in range(12)] + [(None, "rnull")]
    rng.shuffle(left)
    rng.shuffle(right)
    return (spark.createDataFrame(left, "k string, a string"), spark.createDataFrame(right, "k string, b string"))


def test_skew_join_inner_equals_plain_join(spark):
    left, right = skewed_sides(spark)
    salted = skew_join(left, right, "k", portion=50)
    plain = left.join(right, "k")
    assert canon(salted.select("k", "a", "b").collect()) == canon(plain.select("k", "a", "b").collect())


def test_repeats_of_one_pair_spread_over_tasks(spark):
    left = spark.createDataFrame([("hot", "same")] * 400 + [("cold", "x")], "k string, a string")
    right = spark.createDataFrame([("hot", "note")] * 100 + [("cold", "y")], "k string, b string")
    assert counted_pairs(left, right, "k", 100).agg({"_repeats": "max"}).first()[0] == 100
    sizes = [r["count"] for r in skew_join(left, right, "k", portion=100).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_001
    assert max(sizes) < 2 * sum(sizes) / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_pairs_are_made_where_rows_meet_and_never_moved(spark):
    left, right = skewed_sides(spark)
    plan = skew_join(left, right, "k", portion=50)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan[:plan.index("Join Inner")]


def test_pair_counts_beyond_64_bits_rank_and_become_null(spark):
    sides = [spark.createDataFrame([("1", 4_000_000_000), ("2", 3)], f"CRASH_ID string, {w} long") for w in ("a", "b", "c")]
    makes = spark.createDataFrame([("1", "BIG", 1), ("2", "SMALL", 1)], "CRASH_ID string, make string, d long")
    counts = weighted_pairs([*sides, makes], ["a", "b", "c", "d"], ["make"], "n")
    assert [tuple(r) for r in with_long(top_k(counts, "n", "make", 2), "n").collect()] == [("BIG", None), ("SMALL", 27)]


def test_pair_count_equals_brute_force(spark):
    u = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), (None, "A"), ("3", None)]
    p = [("1", "x"), ("1", "y"), ("2", "x"), ("2", "x"), (None, "x"), ("3", "z"), ("4", "x")]
    units = spark.createDataFrame(u, "CRASH_ID string, STYLE string")
    persons = spark.createDataFrame(p, "CRASH_ID string, ETH string")
    got = pair_count(units, persons, ["STYLE", "ETH"], "PAIRS", left_keys=["STYLE"], right_keys=["ETH"])
    expected = {}
    for (cu, s), (cp, e) in itertools.product(u, p):
        if cu is not None and cu == cp:
            expected[(s, e)] = expected.get((s, e), 0) + 1
    assert canon(with_long(got, "PAIRS").collect()) == canon([(s, e, n) for (s, e), n in expected.items()])


def test_top_k_and_rank_slice_break_ties_on_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 7), ("d", 1), ("e", None)], "k string, m long")
    assert [r.k for r in top_k(df, "m", "k", 3).collect()] == ["c", "a", "b"]
    assert [tuple(r) for r in top_k(df, "m", "k", 2, position="pos").collect()] == [("c", 7, 1), ("a", 5, 2)]
    got = [tuple(r) for r in rank_slice(df, "m", "k", 3, 5, position="pos").collect()]
    assert got == [("b", 5, 3), (None, 5, 4), ("d", 1, 5)]


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(3)
    data = [(f"k{i:03d}", rng.randint(0, 20)) for i in range(500)] + [(None, 3)]
    df = spark.createDataFrame(data, "k string, m long").repartition(7)
    got = sorted((r.pos, r.k, r.m) for r in number_rows(df, "m", "k", "pos").collect())
    ordered = sorted(data, key=lambda t: (-t[1], t[0] is None, t[0] or ""))
    assert got == [(i + 1, k, m) for i, (k, m) in enumerate(ordered)]


def test_leaders_per_group_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), (None, "x", 2), (None, None, 2), ("b", None, 1)],
                               "g string, v string, n long")
    got = canon(leaders_per_group(df, "g", "n").collect())
    assert got == canon([("a", "x", 3), ("a", "y", 3), (None, "x", 2), (None, None, 2), ("b", None, 1)])


def test_pivot_count_null_and_zero_cells(spark):
    df = spark.createDataFrame([("1", "MALE"), ("1", "MALE"), ("2", "FEMALE"), ("3", "Male"), (None, "MALE"), ("4", None)],
                               "c string, g string")
    empty = {r.c: (r.MALE, r.FEMALE) for r in pivot_count(df, "c", "g", ("MALE", "FEMALE")).collect()}
    assert empty == {"1": (2, None), "2": (None, 1), "3": (None, None), None: (1, None), "4": (None, None)}
    filled = {r.c: (r.MALE, r.FEMALE) for r in pivot_count(df, "c", "g", ("MALE", "FEMALE"), fill_zero=True).collect()}
    assert filled["3"] == (0, 0) and filled[None] == (1, 0)


def test_groups_without_drops_null_groups(spark):
    df = spark.createDataFrame([("1", "FEMALE"), ("1", "MALE"), ("2", "MALE"), ("2", "MALE"), (None, "MALE"), ("3", "FEMALE ")],
                               "c string, g string")
    got = canon(groups_without(df, "c", F.col("g") == "FEMALE").collect())
    assert got == canon([("2", "MALE"), ("2", "MALE"), ("3", "FEMALE ")])


def test_text_number_parsers(spark):
    values = ["3", "3.0", "2.5", " 3 ", "-0", "+4", "1e3", "NA", "", "x", None, "1.", ".5", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", integer_part("t").alias("i"), decimal_value("t").alias("d")).collect()
    ints = {r.t: r.i for r in got}
    decs = {r.t: r.d for r in got}
    assert ints == {"3": 3, "3.0": 3, "2.5": 2, " 3 ": 3, "-0": 0, "+4": 4, "1e3": None, "NA": None, "": None,
                    "x": None, None: None, "1.": 1, ".5": None, "99999999999999999999": None}
    assert decs["2.5"] == 2.5 and decs[" 3 "] == 3.0 and decs[".5"] == 0.5 and decs["1e3"] is None and decs["x"] is None


def test_long_integers_are_compared_by_their_sign(spark):
    values = {"3": True, "2": False, "99999999999999999999": True, "-99999999999999999999.5": False, "0" * 30 + "2": False, "0" * 30 + "3": True,
              "1" * 60: True, "9" * 20 + "x": None, "": None, None: None}
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert {r.t: r.above for r in df.select("t", integer_above("t", 2).alias("above")).collect()} == values


def test_totals_are_cut_only_after_summing(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "t string").agg(exact_total("t")).first()[0]

    assert total("0.9999999") == 0
    assert total("0.9999999", ".0000001") == 1
    assert total("-0.5", "-0.6", "NA", None) == -1
    assert total("-1", "0.0000001") == 0
    assert total("-2.", "+0.5") == -1
    assert total("99999999999999999999", "-99999999999999999998") == 1
    assert total("99999999999999999999") is None
    assert total("x", None) is None
    pairs = spark.createDataFrame([("1", "2.7"), ("NA", "5"), ("0.3", "0"), ("4", None)], "a string, b string")
    assert pairs.agg(exact_total("a", "b")).first()[0] == 4


def test_damage_levels(spark):
    values = ["DAMAGED 10", "LEVEL 5 - 2ND AXLE", "DAMAGED 4", "damaged 6", "NA", "NO DAMAGE", "UNKNOWN", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: (r.d, r.a) for r in df.select("t", first_digits("t").alias("d"), level_above("t", 4).alias("a")).collect()}
    assert got == {"DAMAGED 10": ("10", True), "LEVEL 5 - 2ND AXLE": ("5", True), "DAMAGED 4": ("4", False),
                   "damaged 6": ("6", True), "NA": ("", False), "NO DAMAGE": ("", False), "UNKNOWN": ("", False),
                   None: (None, False)}


def test_sketches_within_five_percent(spark):
    rng = random.Random(11)
    rows = [(f"s{rng.randint(0, 4)}", f"c{rng.randint(0, 40000)}") for _ in range(60000)] + [("empty", None)]
    df = spark.createDataFrame(rows, "s string, c string")
    approx = {r.s: r.n for r in approx_distinct_per_group(df, "s", "c", "n").collect()}
    exact = {r.s: r.n for r in df.groupBy("s").agg(F.count_distinct("c").alias("n")).collect()}
    assert approx["empty"] == 0.0
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n
    a = spark.createDataFrame([(f"c{i}",) for i in range(0, 30000)], "k string")
    b = spark.createDataFrame([(f"c{i}",) for i in range(20000, 50000)] + [(None,)], "k string")
    common = approx_common_keys(a, b, "k", "n").collect()[0].n
    assert abs(common - 10000) <= 500


def test_crash_fanout_profile_matches_exact_counts(spark, odd):
    got = jobs.crash_fanout_profile(spark, odd).collect()[0]
    con = duck(odd)
    exact = con.execute("""
        WITH ids AS (SELECT CRASH_ID, 'P' s FROM primary_person UNION ALL SELECT CRASH_ID, 'U' FROM units
                     UNION ALL SELECT CRASH_ID, 'C' FROM charges UNION ALL SELECT CRASH_ID, 'D' FROM damages),
        c AS (SELECT CRASH_ID, COUNT(*) FILTER (WHERE s = 'U') * COUNT(*) FILTER (WHERE s = 'P') AS n
              FROM ids WHERE CRASH_ID IS NOT NULL GROUP BY 1)
        SELECT COUNT(*), SUM(n), MAX(n), list(n ORDER BY n) FROM c""").fetchone()
    crashes, total, biggest, values = exact
    assert (got.CRASHES, got.TOTAL_PAIRS, got.MAX_PAIRS) == (crashes, total, biggest)
    assert abs(got.TOP_CRASH_SHARE - biggest / total) < 1e-12
    for q, v in [(0.5, got.P50_PAIRS), (0.9, got.P90_PAIRS), (0.99, got.P99_PAIRS)]:
        below = sum(1 for x in values if x < v) / crashes
        at_most = sum(1 for x in values if x <= v) / crashes
        assert below - 1e-4 <= q <= at_most + 1e-4


def test_common_key_estimate_of_empty_sides_is_zero(spark):
    empty = spark.createDataFrame([], "k string")
    some = spark.createDataFrame([("a",), (None,)], "k string")
    assert approx_common_keys(empty, empty, "k", "n").collect()[0].n == 0.0
    assert approx_common_keys(some, empty, "k", "n").collect()[0].n == 0.0
