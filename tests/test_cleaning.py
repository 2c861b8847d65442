"""Cleaned tables: every row is accounted for, and cleaning twice changes nothing."""

from __future__ import annotations

import re
from collections import Counter

from roadstats import jobs
from roadstats.plans import cleaning as C
from roadstats.tables import INPUT_TABLES, open_tables
from tests.conftest import canon, duck
from tests.rows import charges, damages


def counts(result):
    return {r.TABLE_NAME: tuple(r)[1:] for r in result.collect()}


def test_rows_are_repaired_combined_or_set_aside(spark, scratch_dir):
    ids = ["20418833", " 20418833", "20418833.00 ", "20418833.5", "020418833", "20418833.", "x", "", None, None, None, "\t7", "7\n", "-7", "7", "7"]
    notes = damages(spark, *[{"CRASH_ID": i, "DAMAGED_PROPERTY": "FENCE "} for i in ids])
    none = charges(spark)
    root = f"{scratch_dir}/cleaned-rows"
    got = counts(C.clean_tables({"damages": notes, "charges": none}, root))
    assert got == {"damages": (16, 10, 2, 3, 3), "charges": (0, 0, 0, 0, 0)}
    assert canon(C.read_cleaned(notes, root, "damages").collect()) == canon([(i, "FENCE ") for i in ("20418833", "020418833", "7")])
    aside = C.read_cleaned(notes, root, "damages", C.QUARANTINED).collect()
    assert canon(aside) == canon([(i, "FENCE ") for i in ("20418833.5", "20418833.", "x", "", None, None, None, "\t7", "7\n", "-7")])
    assert C.read_cleaned(none, root, "charges").collect() == []


def brute_counts(rows, columns):
    at, kept, repaired, aside = columns.index("CRASH_ID"), set(), 0, 0
    for row in rows:
        number = re.fullmatch(r" *([0-9]+)(\.0+)? *", row[at] or "", re.ASCII)
        aside += not number
        if number:
            repaired += number.group(1) != row[at]
            kept.add((*row[:at], number.group(1), *row[at + 1:]))
    return len(rows), aside, repaired, len(rows) - aside - len(kept), len(kept)


def test_counts_add_up_and_a_second_cleaning_finds_nothing(spark, odd, scratch_dir):
    tables, root = open_tables(spark, odd, INPUT_TABLES), f"{scratch_dir}/cleaned-once"
    first = counts(C.clean_tables(tables, root))
    con = duck(odd)
    for name, table in tables.items():
        assert first[name] == brute_counts(con.execute(f"SELECT * FROM {name}").fetchall(), table.columns)
        read, aside, _, repeated, kept = first[name]
        assert read == aside + repeated + kept
        unusable = Counter(map(tuple, table.where(C.crash_number().isNull()).collect()))
        assert Counter(map(tuple, C.read_cleaned(table, root, name, C.QUARANTINED).collect())) == unusable
    cleaned = {name: C.read_cleaned(table, root, name) for name, table in tables.items()}
    again = counts(C.clean_tables(cleaned, f"{scratch_dir}/cleaned-twice"))
    assert again == {name: (kept, 0, 0, 0, kept) for name, (*_, kept) in first.items()}
    for name, table in cleaned.items():
        assert canon(C.read_cleaned(table, f"{scratch_dir}/cleaned-twice", name).collect()) == canon(table.collect())


def test_an_earlier_cleaning_is_replaced(spark, odd, scratch_dir):
    spark.conf.set("spark.roadstats.output.dir", f"{scratch_dir}/cleaned-job")
    try:
        first, second = counts(jobs.clean_tables(spark, odd)), counts(jobs.clean_tables(spark, odd))
    finally:
        spark.conf.unset("spark.roadstats.output.dir")
    assert first == second
