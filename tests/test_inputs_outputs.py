"""Reading inputs, writing report folders, and report runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.plans import batch as B
from roadstats.plans.inputs import dataset_load, required_columns_check
from roadstats.settings import ADVISORY_PARTITION_BYTES, cluster_settings, shuffle_partitions
from roadstats.sources import MissingInputError, csv_scan, csv_sink, format_scan, load_dataset
from roadstats.tables import INPUT_TABLES, check_required_columns, dataset_paths, open_tables
from tests.conftest import canon
from tests.rows import persons, units


def data_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [("NA", "PASSENGER CAR, 4-DOOR", "01234", None, ""), ("x", "OTHER  (EXPLAIN IN NARRATIVE)", "007", "a", " b ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    target = f"{scratch_dir}/round-trip"
    csv_sink(df, target)
    back = csv_scan(spark, target)
    assert back.dtypes == [(c, "string") for c in "abcde"]
    assert canon(back.collect()) == canon([("NA", "PASSENGER CAR, 4-DOOR", "01234", None, None),
                                           ("x", "OTHER  (EXPLAIN IN NARRATIVE)", "007", "a", "b")])


def test_csv_sink_replaces_folder_with_one_headed_file(spark, scratch_dir):
    target = f"{scratch_dir}/sink"
    csv_sink(spark.createDataFrame([("1", "A,B")] * 3, "x string, y string").repartition(3), target)
    csv_sink(spark.createDataFrame([("2", None)], "x string, y string"), target)
    files = data_files(target)
    assert len(files) == 1
    with open(os.path.join(target, files[0])) as fh:
        assert fh.read().splitlines() == ["x,y", "2,"]
    assert [tuple(r) for r in csv_scan(spark, target).collect()] == [("2", None)]


def test_csv_sink_quotes_commas(spark, scratch_dir):
    target = f"{scratch_dir}/quoted"
    csv_sink(spark.createDataFrame([("PASSENGER CAR, 2-DOOR",)], "s string"), target)
    with open(os.path.join(target, data_files(target)[0])) as fh:
        assert fh.read().splitlines() == ["s", '"PASSENGER CAR, 2-DOOR"']


def test_empty_report_still_has_header(spark, scratch_dir):
    target = f"{scratch_dir}/empty"
    csv_sink(spark.createDataFrame([], "DRVR_LIC_STATE_ID string, accident_count bigint"), target)
    files = data_files(target)
    assert len(files) == 1
    with open(os.path.join(target, files[0])) as fh:
        assert fh.read().splitlines() == ["DRVR_LIC_STATE_ID,accident_count"]


def test_dataset_load_counts_every_table(spark, odd):
    got = {r.TABLE_NAME: r.ROW_COUNT for r in dataset_load(spark, dataset_paths(odd), fmt="parquet").collect()}
    assert set(got) == set(INPUT_TABLES)
    assert got["units"] == spark.read.parquet(f"{odd}/units.parquet").count()


def test_missing_input_names_the_table(spark, odd, scratch_dir):
    paths = dataset_paths(odd)
    paths["damages"] = f"{scratch_dir}/no-such-table.parquet"
    with pytest.raises(MissingInputError, match="damages"):
        load_dataset(spark, paths, fmt="parquet")
    del paths["damages"]
    with pytest.raises(MissingInputError, match="damages"):
        load_dataset(spark, paths, fmt="parquet")


def test_format_scan_reads_table_unchanged(spark, odd):
    df = format_scan(spark, f"{odd}/damages.parquet", "parquet")
    assert df.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert df.schema == spark.read.parquet(f"{odd}/damages.parquet").schema
    assert df.exceptAll(spark.read.parquet(f"{odd}/damages.parquet")).isEmpty()


def test_required_columns_check(spark, odd):
    tables = open_tables(spark, odd, ["primary_person", "units", "charges", "damages"])
    assert all(r.PRESENT for r in required_columns_check(spark, tables).collect())
    tables["charges"] = tables["charges"].drop("CHARGE")
    rows = {(r.TABLE_NAME, r.COLUMN_NAME): r.PRESENT for r in required_columns_check(spark, tables).collect()}
    assert rows[("charges", "CHARGE")] is False and rows[("charges", "CRASH_ID")] is True
    with pytest.raises(ValueError, match="charges: CHARGE"):
        check_required_columns(tables)


@pytest.mark.parametrize("bad", [0, -1, 11, "x", "", None, 2.5])
def test_report_number_rejected_before_writing(spark, odd, scratch_dir, bad):
    root = f"{scratch_dir}/rejected"
    with pytest.raises(ValueError):
        B.run_report(spark, bad, dataset_paths(odd), root, fmt="parquet")
    assert not os.path.exists(root)


def test_report_by_number_writes_only_its_folder_from_csv_inputs(spark, scratch_dir):
    p = persons(spark, {"CRASH_ID": "1", "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "3"},
                {"CRASH_ID": "2", "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "NA"})
    u = units(spark, {"CRASH_ID": "1", "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR"})
    inputs = {}
    for name, df in {"primary_person": p, "units": u}.items():
        inputs[name] = f"{scratch_dir}/csv-inputs/{name}"
        csv_sink(df, inputs[name])
    root = f"{scratch_dir}/by-number"
    summary = B.run_report(spark, "1", inputs, root)
    assert [tuple(r) for r in summary.collect()] == [(1, 1)]
    assert sorted(os.listdir(root)) == ["1"]
    assert [tuple(r) for r in csv_scan(spark, f"{root}/1").collect()] == [("1",)]
    B.run_report(spark, 1, inputs, root)
    assert len(data_files(f"{root}/1")) == 1


def test_resume_finishes_an_interrupted_run(spark, odd, scratch_dir):
    root = f"{scratch_dir}/resume"
    tables = open_tables(spark, odd, INPUT_TABLES)
    for n in (1, 2, 3):
        B.write_report(n, tables, root)
    os.makedirs(f"{root}/4")
    with open(f"{root}/4/part-00000-cut.csv", "w") as fh:
        fh.write("NO_OF_VEHICLES\n")  # a write cut off before its commit marker
    assert [B.folder_state(spark, f"{root}/{n}") for n in (1, 4, 5)] == ["complete", "partial", "missing"]
    summary = B.resume_reports(spark, dataset_paths(odd), root, fmt="parquet")
    assert [B.folder_state(spark, f"{root}/{n}") for n in range(1, 11)] == ["complete"] * 10
    for n in range(1, 11):
        assert len(data_files(f"{root}/{n}")) == 1
    fresh = f"{scratch_dir}/uninterrupted"
    expected = B.run_reports(spark, dataset_paths(odd), fresh, fmt="parquet")
    assert canon(summary.collect()) == canon(expected.collect())
    for n in range(1, 11):
        assert canon(csv_scan(spark, f"{root}/{n}").collect()) == canon(csv_scan(spark, f"{fresh}/{n}").collect())


def test_cluster_settings_scale_with_input():
    assert shuffle_partitions(10 * 1024 * 1024, 8) == 24
    assert shuffle_partitions(100 * 1024**4, 4000) * ADVISORY_PARTITION_BYTES >= 10**14
    assert shuffle_partitions(1024**3, 8000) == 24000
    conf = cluster_settings(100 * 1024**4, 4000)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) * ADVISORY_PARTITION_BYTES >= 10**14


def test_command_line_runs_one_report_and_rejects_bad_numbers(spark, odd, scratch_dir):
    from roadstats.__main__ import main

    args = [f"--input={name}={path}" for name, path in dataset_paths(odd).items()]
    root = f"{scratch_dir}/cli"
    assert main(args + ["--output", root, "--format", "parquet", "--report", "2"], spark) == [(2, 1)]
    assert sorted(os.listdir(root)) == ["2"]
    with pytest.raises(ValueError):
        main(args + ["--output", root, "--format", "parquet", "--report", "0"], spark)


def test_numbers_come_back_as_text(spark, scratch_dir):
    crashes = spark.createDataFrame([("20418833", 4), ("20418907", 11)], "CRASH_ID string, UNITS bigint")
    target = f"{scratch_dir}/crashes"
    csv_sink(crashes, target)
    back = csv_scan(spark, target)
    assert back.columns == ["CRASH_ID", "UNITS"]
    assert back.dtypes == [("CRASH_ID", "string"), ("UNITS", "string")]
    assert sorted(tuple(r) for r in back.collect()) == [("20418833", "4"), ("20418907", "11")]
    headerless = csv_scan(spark, target, header=False)
    assert headerless.count() == 3 and headerless.columns == ["_c0", "_c1"]


def test_typed_columnar_inputs_are_read_as_text(spark, scratch_dir):
    from roadstats.sources import load_table

    target = f"{scratch_dir}/typed.parquet"
    spark.createDataFrame([("1", 3, 2.5)], "CRASH_ID string, DEATH_CNT int, TOT_INJRY_CNT double").write.parquet(target)
    df = load_table(spark, target, fmt="parquet")
    assert df.dtypes == [("CRASH_ID", "string"), ("DEATH_CNT", "string"), ("TOT_INJRY_CNT", "string")]
    assert [tuple(r) for r in df.collect()] == [("1", "3", "2.5")]


def test_full_run_over_csv_inputs(spark, odd, scratch_dir):
    from roadstats.__main__ import main

    inputs = {}
    for name in INPUT_TABLES:
        inputs[name] = f"{scratch_dir}/csv-dataset/{name}"
        csv_sink(spark.read.parquet(f"{odd}/{name}.parquet"), inputs[name])
    root = f"{scratch_dir}/csv-run"
    summary = main([f"--input={n}={p}" for n, p in inputs.items()] + ["--output", root, "--cache-inputs"], spark)
    assert [n for n, _ in summary] == list(range(1, 11))
    tables = {n: csv_scan(spark, p) for n, p in inputs.items()}
    for n, rows in summary:
        assert len(data_files(f"{root}/{n}")) == 1
        assert rows == B.build_report(n, tables).count()
    with open(f"{root}/3/part-99999-stray.csv", "w") as fh:
        fh.write("VEH_MAKE_ID\n")  # a leftover file from a cut-off rewrite
    resumed = main([f"--input={n}={p}" for n, p in inputs.items()] + ["--output", root, "--resume"], spark)
    assert resumed == summary
    assert len(data_files(f"{root}/3")) == 1


@pytest.mark.parametrize("fmt", ["orc", "json", "parquet"])
def test_other_formats_load_as_the_same_text_table(spark, odd, scratch_dir, fmt):
    damages = spark.read.parquet(f"{odd}/damages.parquet")
    target = f"{scratch_dir}/damages-{fmt}"
    damages.write.format(fmt).save(target)
    loaded = load_dataset(spark, {"damages": target}, fmt=fmt, names=("damages",))["damages"]
    assert sorted(loaded.dtypes) == sorted(damages.dtypes)
    assert canon(loaded.select(*damages.columns).collect()) == canon(damages.collect())


def test_report_jobs_write_under_the_configured_root(spark, odd, scratch_dir):
    root = f"{scratch_dir}/configured-root"
    spark.conf.set("spark.roadstats.output.dir", root)
    try:
        rows = jobs.two_wheeler_count(spark, odd).collect()
    finally:
        spark.conf.unset("spark.roadstats.output.dir")
    assert [tuple(r) for r in csv_scan(spark, f"{root}/2").collect()] == [(str(rows[0][0]),)]


def test_a_failing_report_stops_the_run_and_keeps_earlier_folders(spark, odd, scratch_dir, monkeypatch):
    def broken(*tables):
        raise RuntimeError("report failed")

    monkeypatch.setitem(B.REPORTS, 5, B.Report(5, "top_state_without_females", ("primary_person",), broken))
    root = f"{scratch_dir}/stopped"
    with pytest.raises(RuntimeError, match="report failed"):
        B.run_reports(spark, dataset_paths(odd), root, fmt="parquet")
    assert sorted(os.listdir(root), key=int) == ["1", "2", "3", "4"]
    assert all(B.folder_state(spark, f"{root}/{n}") == "complete" for n in (1, 2, 3, 4))


def test_one_report_needs_only_its_own_tables(spark, odd, scratch_dir):
    only_units = {"units": f"{odd}/units.parquet"}
    summary = B.run_report(spark, 2, only_units, f"{scratch_dir}/units-only", fmt="parquet")
    assert [tuple(r) for r in summary.collect()] == [(2, 1)]
    with pytest.raises(MissingInputError, match="primary_person"):
        B.run_report(spark, 3, only_units, f"{scratch_dir}/units-only", fmt="parquet")


def test_csv_inputs_keep_values_as_stored(spark, scratch_dir):
    folder = f"{scratch_dir}/raw-csv"
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w") as fh:
        # Made-up rows: a sentinel, a leading zero, surrounding spaces, an empty field and a quoted comma.
        fh.write('CRASH_ID,DRVR_ZIP,PRSN_GNDR_ID,DEATH_CNT\n')
        fh.write('0012,NA, FEMALE ,\n')
        fh.write('13,"01234, X",MALE,3\n')
    table = load_dataset(spark, {"primary_person": folder}, fmt="csv", names=("primary_person",))["primary_person"]
    assert table.dtypes == [(c, "string") for c in ("CRASH_ID", "DRVR_ZIP", "PRSN_GNDR_ID", "DEATH_CNT")]
    assert sorted(tuple(r) for r in table.collect()) == [("0012", "NA", " FEMALE ", None), ("13", "01234, X", "MALE", "3")]


def test_a_rewritten_table_is_read_with_its_new_columns(spark, scratch_dir):
    from roadstats.sources import load_table

    target = f"{scratch_dir}/rewritten"
    csv_sink(spark.createDataFrame([("1", "SPEED")], "CRASH_ID string, CHARGE string"), target)
    assert load_table(spark, target).first().asDict() == {"CRASH_ID": "1", "CHARGE": "SPEED"}
    csv_sink(spark.createDataFrame([("SPEED", "1")], "CHARGE string, CRASH_ID string"), target)
    assert load_table(spark, target).first().asDict() == {"CRASH_ID": "1", "CHARGE": "SPEED"}
    csv_sink(spark.createDataFrame([("1",)], "CRASH_ID string"), target)
    assert load_table(spark, target).columns == ["CRASH_ID"]


def test_values_with_line_breaks_survive_a_round_trip(spark, scratch_dir):
    from roadstats.sources.sinks import read_back

    rows = spark.createDataFrame([("1", "FENCE\nAND GATE"), ("2", "MAILBOX")], "CRASH_ID string, DAMAGED_PROPERTY string")
    csv_sink(rows, f"{scratch_dir}/line-breaks")
    assert sorted(map(tuple, read_back(spark, rows, f"{scratch_dir}/line-breaks").collect())) == [("1", "FENCE\nAND GATE"), ("2", "MAILBOX")]


def test_streams_read_their_own_table_only(spark, odd, scratch_dir):
    import shutil

    from roadstats import jobs

    folder = f"{scratch_dir}/stream-folder"
    os.makedirs(folder)
    for name in ("units", "units_2023_backup"):
        shutil.copy(f"{odd}/units.parquet", f"{folder}/{name}.parquet")
    got = jobs.makes_casualty_totals_streaming(spark, folder)
    assert got.exceptAll(jobs.cast_integer(spark, odd)).isEmpty()
