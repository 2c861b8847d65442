"""One spelling per code: the replaced spellings, and the tables written with the standard ones."""

from __future__ import annotations

from collections import Counter

import pytest

from roadstats import jobs
from roadstats.plans import codes as H
from roadstats.tables import open_tables
from tests.conftest import canon, duck
from tests.rows import charges


@pytest.mark.parametrize("most_sent", [H.MOST_SENT, 0])
def test_variants_take_the_commonest_spelling(spark, scratch_dir, monkeypatch, most_sent):
    monkeypatch.setattr(H, "MOST_SENT", most_sent)
    texts = ["SPEED"] * 3 + ["speed", "SPE ED.", "SPE ED", "b", "B", "b", "B", "tie", "TIE", None, "", " ", ".", "NA"]
    rows = charges(spark, *[{"CRASH_ID": str(i), "CHARGE": t} for i, t in enumerate(texts)])
    root = f"{scratch_dir}/codes-{most_sent}"
    got = H.harmonise_codes({"charges": rows}, root)
    standards = {"speed": "SPEED", "SPE ED.": "SPEED", "SPE ED": "SPEED", "b": "B", "tie": "TIE", " ": "", ".": ""}
    counts = Counter(texts)
    assert canon(got.collect()) == canon([("charges", "CHARGE", v, s, counts[v]) for v, s in standards.items()])
    written = spark.read.parquet(f"{root}/charges")
    assert written.columns == rows.columns
    assert canon(written.select("CRASH_ID", "CHARGE").collect()) == canon([(str(i), standards.get(t, t)) for i, t in enumerate(texts)])
    assert H.variant_spellings({"charges": written}).collect() == []


def test_job_equals_reference_sql(spark, odd):
    columns = {name: table.columns for name, table in open_tables(spark, odd, H.CODED_TABLES).items()}
    assert canon(jobs.harmonise_codes(spark, odd).collect()) == canon(duck(odd).execute(H.harmonise_codes_sql(columns)).fetchall())
