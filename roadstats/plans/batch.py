"""Running reports and writing their folders.

Report ``N`` (1 to 10) is written to ``<root>/N`` as one headed CSV file.
``run_reports`` runs all ten in order, ``run_report`` runs one and reads only
the tables it needs, and ``resume_reports`` finishes a run that stopped
part-way by re-running only the reports whose folder is missing or
incomplete.  Each report is one Spark job (its write); the returned summary
table counts the rows actually written, reading the folders back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.plans import reports as R
from roadstats.sources.files import csv_scan, load_dataset, text_schema
from roadstats.sources.sinks import csv_sink
from roadstats.sources.staging import stage
from roadstats.tables import (
    CHARGES,
    DAMAGES,
    INPUT_TABLES,
    PERSONS,
    REQUIRED_COLUMNS,
    UNITS,
    check_required_columns,
)


@dataclass(frozen=True)
class Report:
    number: int
    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


# The report run, in order: number, name, tables read (in argument order), builder.
REPORTS: dict[int, Report] = {
    r.number: r
    for r in (
        Report(1, "male_fatality_count", (PERSONS,), R.male_fatality_count),
        Report(2, "two_wheeler_count", (UNITS,), R.two_wheeler_count),
        Report(3, "top_makes_fatal_no_airbag", (UNITS, PERSONS), R.top_makes_fatal_no_airbag),
        Report(4, "licensed_hit_and_run_count", (UNITS, PERSONS), R.licensed_hit_and_run_count),
        Report(5, "top_state_without_females", (PERSONS,), R.top_state_without_females),
        Report(6, "makes_by_casualties_3_to_5", (UNITS,), R.makes_by_casualties),
        Report(7, "top_ethnicity_per_body_style", (UNITS, PERSONS), R.top_ethnicity_per_body_style),
        Report(8, "top_zips_alcohol", (UNITS, PERSONS), R.top_zips_alcohol),
        Report(9, "insured_severe_no_property_damage", (DAMAGES, UNITS), R.insured_severe_no_property_damage),
        Report(10, "top_makes_speeding", (CHARGES, PERSONS, UNITS), R.top_makes_speeding),
    )
}


_REPORT_SQL = {
    1: R.MALE_FATALITY_COUNT_SQL,
    2: R.TWO_WHEELER_COUNT_SQL,
    3: R.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
    4: R.LICENSED_HIT_AND_RUN_COUNT_SQL,
    5: R.TOP_STATE_WITHOUT_FEMALES_SQL,
    6: R.MAKES_BY_CASUALTIES_3_TO_5_SQL,
    7: R.TOP_ETHNICITY_PER_BODY_STYLE_SQL,
    8: R.TOP_ZIPS_ALCOHOL_SQL,
    9: R.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL,
    10: R.TOP_MAKES_SPEEDING_SQL,
}


def written_rows_sql(numbers: list[int]) -> str:
    """DuckDB query giving ``REPORT`` and ``ROWS`` for the listed reports."""
    return "\nUNION ALL\n".join(
        f"SELECT CAST({n} AS INTEGER) AS REPORT, CAST(COUNT(*) AS BIGINT) AS ROWS FROM ({_REPORT_SQL[n]}) r{n}"
        for n in numbers
    )


REPORT_BATCH_SQL = written_rows_sql(list(range(1, 11)))
REPORT_BY_NUMBER_10_SQL = written_rows_sql([10])


def report_number(value: object) -> int:
    """Validate a report number: an integer from 1 to 10 (0 does not mean 'all')."""
    if isinstance(value, bool):
        raise ValueError(f"invalid report number {value!r}; expected 1 to {len(REPORTS)}")
    try:
        n = int(str(value).strip()) if not isinstance(value, int) else value
    except ValueError:
        raise ValueError(f"invalid report number {value!r}; expected 1 to {len(REPORTS)}") from None
    if n not in REPORTS:
        raise ValueError(f"invalid report number {value!r}; expected 1 to {len(REPORTS)}")
    return n


def build_report(n: int, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The lazy table of report ``n`` over opened input tables."""
    report = REPORTS[report_number(n)]
    return report.build(*(tables[name] for name in report.inputs))


def report_folder(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{n}"


def write_report(n: int, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Compute report ``n``, replace ``<root>/n`` with it, and return the report's table.

    The report is computed once and staged as Parquet in the shared folder;
    the CSV write and the returned table both read that copy, so the inputs
    are not scanned again and a lost executor never forces a rerun of the
    whole report.  The staged copy keeps values exactly (the CSV writer trims
    surrounding spaces).
    """
    df = stage(build_report(n, tables), f"report-{n}")
    csv_sink(df, report_folder(root, n))
    return df


def written_rows(spark: SparkSession, root: str, numbers: list[int]) -> DataFrame:
    """``REPORT``, ``ROWS``: data rows found in each written report folder.

    The folders are read with a fixed one-column schema, since only their
    rows are counted; this skips a header-reading job per folder.
    """
    first_column = text_schema(["_first"])
    parts = [
        csv_scan(spark, report_folder(root, n), schema=first_column, line_breaks=True).agg(F.count(F.lit(1)).alias("ROWS"))
        .select(F.lit(n).cast("int").alias("REPORT"), "ROWS")
        for n in numbers
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_inputs(spark: SparkSession, locations: Mapping[str, str], fmt: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    tables = load_dataset(spark, locations, fmt=fmt, names=names)
    check_required_columns(tables)
    return tables


def _write_all(numbers: list[int], tables: dict[str, DataFrame], root: str, cache_inputs: bool) -> None:
    """Write the listed reports in order, optionally over cached input columns released afterwards."""
    cached = []
    if cache_inputs:
        for name, columns in REQUIRED_COLUMNS.items():
            if name in tables:
                tables[name] = tables[name].select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(tables[name])
    try:
        for n in numbers:
            write_report(n, tables, root)
    finally:
        for df in cached:
            df.unpersist()


def run_reports(spark: SparkSession, locations: Mapping[str, str], root: str, fmt: str = "csv",
                cache_inputs: bool | None = None) -> DataFrame:
    """Run reports 1 to 10 in order, writing each folder; a failure stops the run.

    All six inputs are bound and checked for their required columns before
    the first report runs.  With ``cache_inputs`` the columns the reports
    read are kept (memory, spilling to disk) for the run and released after
    it, so each table is parsed once instead of once per report: worth it
    for text inputs such as CSV, where parsing dominates; columnar inputs
    are cheaper to re-read than to cache.  Left unset, it is on for CSV.
    """
    tables = open_inputs(spark, locations, fmt, INPUT_TABLES)
    _write_all(list(REPORTS), tables, root, fmt == "csv" if cache_inputs is None else cache_inputs)
    return written_rows(spark, root, list(REPORTS))


def run_report(spark: SparkSession, n: object, locations: Mapping[str, str], root: str, fmt: str = "csv") -> DataFrame:
    """Run one report chosen by number, reading only its tables and writing only its folder."""
    number = report_number(n)
    tables = open_inputs(spark, locations, fmt, REPORTS[number].inputs)
    write_report(number, tables, root)
    return written_rows(spark, root, [number])


def folder_state(spark: SparkSession, path: str) -> str:
    """``complete``, ``partial`` or ``missing`` for a report folder.

    Complete means the write was committed (``_SUCCESS`` present), nothing is
    left in ``_temporary``, and exactly one data file exists.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "missing"
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    data = [n for n in names if n.startswith("part-")]
    if "_SUCCESS" in names and "_temporary" not in names and len(data) == 1:
        return "complete"
    return "partial"


def resume_reports(spark: SparkSession, locations: Mapping[str, str], root: str, fmt: str = "csv",
                   cache_inputs: bool | None = None) -> DataFrame:
    """Finish an interrupted run: rewrite every report whose folder is missing or incomplete.

    Complete folders are kept, since the inputs are unchanged; a partial one
    is replaced whole by Spark's overwrite, which leaves no stray part file.
    Only the tables the remaining reports read are opened; ``cache_inputs``
    works as for ``run_reports``.
    """
    todo = [n for n in REPORTS if folder_state(spark, report_folder(root, n)) != "complete"]
    if todo:
        needed = tuple(sorted({t for n in todo for t in REPORTS[n].inputs}, key=INPUT_TABLES.index))
        tables = open_inputs(spark, locations, fmt, needed)
        _write_all(todo, tables, root, fmt == "csv" if cache_inputs is None else cache_inputs)
    return written_rows(spark, root, list(REPORTS))
