"""Every query as a job over a dataset folder: ``job(spark, folder) -> DataFrame``.

A dataset folder holds one Parquet table per input, named
``<folder>/<table>.parquet``.  Each job opens only the tables it needs and
returns the query's lazy result.  Report jobs also write their report folder
(``<root>/<N>``, one headed CSV file): ``root`` is the ``spark.roadstats.output.dir``
setting when present, otherwise a fresh folder under the cluster's shared
checkpoint folder.  Streaming jobs keep their checkpoints and published
batches under the shared folder too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.plans import aggregates as A
from roadstats.plans import batch as B
from roadstats.plans import cleaning as C
from roadstats.plans import codes as H
from roadstats.plans import crash_joins as J
from roadstats.plans import crash_table as T
from roadstats.plans import cube as U
from roadstats.plans import inputs as I
from roadstats.plans import links as L
from roadstats.plans import quality as Q
from roadstats.plans import questions as N
from roadstats.plans import repair as X
from roadstats.plans import reports as R
from roadstats.plans import risk as K
from roadstats.plans import rows as W
from roadstats.plans import vehicles as V
from roadstats.sources import format_scan as scan_format
from roadstats.sources import read_back
from roadstats.sources.sinks import csv_sink as write_csv
from roadstats.streaming import pairs as P
from roadstats.streaming import reports as S
from roadstats.tables import (
    CHARGES,
    DAMAGES,
    ENDORSEMENTS,
    FACTORS,
    INPUT_TABLES,
    PERSONS,
    REQUIRED_COLUMNS,
    RESTRICTIONS,
    UNITS,
    dataset_paths,
    open_tables,
    output_root,
    scratch_path,
    stream_path,
    table_path,
)


def _open(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    tables = open_tables(spark, folder, names)
    return [tables[n] for n in names]


def _write_report(spark: SparkSession, folder: str, n: int) -> DataFrame:
    report = B.REPORTS[n]
    tables = open_tables(spark, folder, report.inputs)
    return B.write_report(n, tables, output_root(spark))


# ----------------------------------------------------------------- reports

def male_fatality_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: person rows of males whose own death count exceeds 2; writes folder 1."""
    return _write_report(spark, folder, 1)


def two_wheeler_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: unit rows whose body style names a motorcycle in any case; writes folder 2."""
    return _write_report(spark, folder, 2)


def top_makes_fatal_no_airbag(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3: five makes most paired with killed persons whose airbag did not deploy; writes folder 3."""
    return _write_report(spark, folder, 3)


def licensed_hit_and_run_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4: crashes with a hit-and-run unit and a validly licensed person; writes folder 4."""
    return _write_report(spark, folder, 4)


def top_state_without_females(spark: SparkSession, folder: str) -> DataFrame:
    """Report 5: licence state with most person rows among crashes without a female; writes folder 5."""
    return _write_report(spark, folder, 5)


def makes_by_casualties_3_to_5(spark: SparkSession, folder: str) -> DataFrame:
    """Report 6: makes placed third to fifth by injuries plus deaths; writes folder 6."""
    return _write_report(spark, folder, 6)


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """Report 7: per body style, the ethnicities most paired with its units, ties kept; writes folder 7."""
    return _write_report(spark, folder, 7)


def top_zips_alcohol(spark: SparkSession, folder: str) -> DataFrame:
    """Report 8: five driver ZIPs with most car-person pairs testing positive for alcohol; writes folder 8."""
    return _write_report(spark, folder, 8)


def insured_severe_no_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Report 9: crashes with a 'NONE' property note and an insured unit damaged above level 4; writes folder 9."""
    return _write_report(spark, folder, 9)


def top_makes_speeding(spark: SparkSession, folder: str) -> DataFrame:
    """Report 10: five makes in speeding charges of licensed drivers from top states in top colours; writes folder 10."""
    return _write_report(spark, folder, 10)


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All ten reports over the folder's six tables, written under the output root."""
    return B.run_reports(spark, dataset_paths(folder), output_root(spark), fmt="parquet")


def report_by_number(spark: SparkSession, folder: str, n: object = 10) -> DataFrame:
    """One report (default 10, the one reading most tables) written under the output root."""
    locations = dataset_paths(folder, (PERSONS, UNITS, CHARGES, DAMAGES))
    return B.run_report(spark, n, locations, output_root(spark), fmt="parquet")


# ---------------------------------------------------------- report pieces

def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3's ranking of makes with the pair counts it is cut from."""
    units, persons = _open(spark, folder, UNITS, PERSONS)
    return R.top_makes_fatal_no_airbag_ranked(units, persons)


def top_states_by_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Report 10's first list: the 25 licence states with most person rows, numbered."""
    (persons,) = _open(spark, folder, PERSONS)
    return R.top_states_by_persons(persons)


def top_colors_licensed(spark: SparkSession, folder: str) -> DataFrame:
    """Report 10's second list: the 10 colours with most pairs involving a driver licence, numbered."""
    units, persons = _open(spark, folder, UNITS, PERSONS)
    return R.top_colors_licensed(units, persons)


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Per real make, injuries plus deaths summed and truncated to a 64-bit integer (report 6's ranking)."""
    (units,) = _open(spark, folder, UNITS)
    return R.casualty_totals(units)


def pair_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-person pairs and contributing crashes per body style: the fan-out behind reports 3, 7, 8, 10."""
    units, persons = _open(spark, folder, UNITS, PERSONS)
    return J.pair_count_by_style(units, persons)


# ------------------------------------------------------------ row queries

def project(spark: SparkSession, folder: str) -> DataFrame:
    """Crash, make and body style of every unit row."""
    return W.project(*_open(spark, folder, UNITS))


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit row with a flag telling whether its body style names a motorcycle."""
    return W.derive_column(*_open(spark, folder, UNITS))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows without the death count that would clash with the units' in a join."""
    return W.drop_columns(*_open(spark, folder, PERSONS))


def alias_column(spark: SparkSession, folder: str) -> DataFrame:
    """Make, style and colour of every unit under short names."""
    return W.alias_column(*_open(spark, folder, UNITS))


def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose injury severity is exactly 'KILLED'."""
    return W.filter_equal(*_open(spark, folder, PERSONS))


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows with a real make (not NULL, not 'NA')."""
    return W.filter_not_equal(*_open(spark, folder, UNITS))


def filter_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose death count, read leniently, exceeds 2."""
    return W.filter_numeric_text(*_open(spark, folder, PERSONS))


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose injury count, read as a number, lies between 2 and 4."""
    return W.filter_range(*_open(spark, folder, UNITS))


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose body style is one of the car styles of report 8."""
    return W.filter_in(*_open(spark, folder, UNITS))


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose first damage scale is present and not a sentinel."""
    return W.filter_not_in(*_open(spark, folder, UNITS))


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Charges whose text contains 'SPEED' (case-sensitive)."""
    return W.filter_like(*_open(spark, folder, CHARGES))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows that carry a driver ZIP."""
    return W.filter_not_null(*_open(spark, folder, PERSONS))


def filter_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Insured units with a damage scale above level 4, under three-valued logic."""
    return W.filter_boolean(*_open(spark, folder, UNITS))


def upper_case(spark: SparkSession, folder: str) -> DataFrame:
    """Body styles upper-cased, as report 2 matches them."""
    return W.upper_case(*_open(spark, folder, UNITS))


def extract_number(spark: SparkSession, folder: str) -> DataFrame:
    """First run of digits of the first damage scale of every unit."""
    return W.extract_number(*_open(spark, folder, UNITS))


def add_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Injuries plus deaths of every unit row; NULL when either is not a number."""
    return W.add_numeric_text(*_open(spark, folder, UNITS))


def parse_count_text(spark: SparkSession, folder: str) -> DataFrame:
    """Death counts of every person row read leniently as integers."""
    return W.parse_count_text(*_open(spark, folder, PERSONS))


# ----------------------------------------------------- aggregate queries

def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unit rows."""
    return A.count_rows(*_open(spark, folder, UNITS))


def scalar_result(spark: SparkSession, folder: str, label: str = "CHARGE_ROWS") -> DataFrame:
    """Number of charge rows as a labelled one-row table, counted in the cluster."""
    return A.scalar_result(*_open(spark, folder, CHARGES), label=label)


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows per licence state."""
    return A.group_count(*_open(spark, folder, PERSONS))


def group_count_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows per make and colour."""
    return A.group_count_multi(*_open(spark, folder, UNITS))


def group_count_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a crash id per driver ZIP."""
    return A.group_count_column(*_open(spark, folder, PERSONS))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Injuries per make, numeric values only, truncated after summing."""
    return A.group_sum(*_open(spark, folder, UNITS))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes with a hit-and-run unit."""
    return A.distinct_keys(*_open(spark, folder, UNITS))


def count_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct crashes with a speeding charge."""
    return A.count_distinct_keys(*_open(spark, folder, CHARGES))


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Every make numbered by unit rows, largest first."""
    return A.sort_desc(*_open(spark, folder, UNITS))


def rank_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Makes at positions 3 to 5 by unit rows."""
    return A.make_rank_slice(*_open(spark, folder, UNITS))


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per body style, the most frequent colour or colours."""
    return A.top_per_group(*_open(spark, folder, UNITS))


def pivot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash, person rows that are exactly 'MALE' and exactly 'FEMALE' (NULL when none)."""
    return A.gender_pivot(*_open(spark, folder, PERSONS))


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The gender cross-tab with missing counts set to 0."""
    return A.fill_nulls(*_open(spark, folder, PERSONS))


def groups_without(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row of crashes that have no female person row."""
    return A.persons_without_females(*_open(spark, folder, PERSONS))


def top_n_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose licence state is among the 25 most frequent."""
    return A.top_state_persons(*_open(spark, folder, PERSONS))


def arg_max(spark: SparkSession, folder: str) -> DataFrame:
    """The licence state with most person rows."""
    return A.top_state(*_open(spark, folder, PERSONS))


# ---------------------------------------------------------- crash joins

def join_using(spark: SparkSession, folder: str) -> DataFrame:
    """Every (unit, damage note) pair of the same crash."""
    return J.units_with_damage_notes(*_open(spark, folder, UNITS, DAMAGES))


def join_on_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Every (speeding charge, licensed person) pair of the same crash, both crash columns kept."""
    return J.speeding_charges_with_licensed(*_open(spark, folder, CHARGES, PERSONS))


def join_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """(speeding charge, person, unit) triples of the same crash per make."""
    return J.speeding_triples_by_make(*_open(spark, folder, CHARGES, PERSONS, UNITS))


def crash_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash, its rows in each table and its unit-person pairs."""
    return J.crash_row_counts(*_open(spark, folder, PERSONS, UNITS, CHARGES, DAMAGES))


def approx_distinct_crashes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crashes per licence state, within a few percent."""
    return J.approx_crashes_by_state(*_open(spark, folder, PERSONS))


def licensed_hit_and_run_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated report 4 count from intersected sketches."""
    return J.approx_licensed_hit_and_run(*_open(spark, folder, UNITS, PERSONS))


# ------------------------------------------------------- vehicle level

def hit_and_run_vehicles_licensed_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Hit-and-run vehicles whose own driver (same crash and unit number) holds a valid licence."""
    return V.hit_and_run_vehicles_licensed_driver(*_open(spark, folder, UNITS, PERSONS))


def top_makes_driver_killed_no_airbag(spark: SparkSession, folder: str) -> DataFrame:
    """Top five makes by vehicles whose own driver was killed with the airbag not deployed."""
    return V.top_makes_driver_killed_no_airbag(*_open(spark, folder, UNITS, PERSONS))


def top_states_by_speeding_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 licence states with most speeding charges of the persons charged, numbered."""
    return V.top_states_by_speeding_charges(*_open(spark, folder, CHARGES, PERSONS))


def hit_and_run_by_licence_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Per licence endorsement and restriction: vehicles whose driver carries it, and how many fled."""
    return V.hit_and_run_by_licence_condition(*_open(spark, folder, UNITS, ENDORSEMENTS, RESTRICTIONS))


# ---------------------------------------------------------- input quality

def code_variant_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each exact code test of the reports matches, and rows it misses by case or spaces."""
    return Q.code_variant_misses(open_tables(spark, folder, (PERSONS, UNITS, DAMAGES)))


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each of the six inputs."""
    return Q.repeated_rows(open_tables(spark, folder, INPUT_TABLES))


def hot_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten crashes with most unit-person pairs: where every pair count is concentrated."""
    return Q.hot_crashes(*_open(spark, folder, PERSONS, UNITS, CHARGES, DAMAGES))


def crash_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, the largest crash's share and quantiles of unit-person pairs per crash."""
    return Q.crash_fanout_profile(*_open(spark, folder, PERSONS, UNITS, CHARGES, DAMAGES))


def unlinked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the crash and unit numbers that no unit has, with the rows that joins lose for it."""
    return L.unlinked_rows(open_tables(spark, folder, INPUT_TABLES))


def report_changes_after_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of the ten reports that change once codes, crash numbers and repeated rows are repaired."""
    raw = open_tables(spark, folder, tuple(REQUIRED_COLUMNS))
    return X.report_changes(raw, X.repaired_tables(raw))


def death_count_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose recorded deaths disagree with those of the persons in them."""
    return N.death_count_conflicts(*_open(spark, folder, UNITS, PERSONS))


# ------------------------------------------------- tables for later analyses

def clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and quarantined copies of the six inputs under ``<root>/cleaned``, and what became of every row."""
    return C.clean_tables(open_tables(spark, folder, INPUT_TABLES), f"{output_root(spark)}/cleaned")


def harmonise_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All tables with one spelling per code under ``<root>/harmonised``, and the spellings that were replaced."""
    return H.harmonise_codes(open_tables(spark, folder, H.CODED_TABLES), f"{output_root(spark)}/harmonised")


def crash_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes by body style, licence state, ethnicity and injury, with every subtotal."""
    return U.crash_cube(*_open(spark, folder, PERSONS, UNITS))


def crash_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crash with the facts that reports ask about, stored in buckets under ``<root>/crash_facts``."""
    facts = T.crash_facts(*_open(spark, folder, PERSONS, UNITS, CHARGES))
    return T.store_crash_facts(facts, f"{output_root(spark)}/crash_facts")


# --------------------------------------------- the questions behind reports

def crashes_over_two_males_killed(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes in which more than two males were killed, over all persons of the crash."""
    return N.crashes_over_two_males_killed(*_open(spark, folder, PERSONS))


def crashes_without_females_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Licence states ranked by their number of crashes without a female."""
    return N.crashes_without_females_by_state(*_open(spark, folder, PERSONS))


def insured_severe_cars_undamaged_property(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes with an insured, badly damaged car and no damaged property."""
    return N.insured_severe_cars_undamaged_property(*_open(spark, folder, UNITS, DAMAGES))


def charged_two_wheelers(spark: SparkSession, folder: str) -> DataFrame:
    """Number of two-wheelers whose driver was charged."""
    return N.charged_two_wheelers(*_open(spark, folder, UNITS, CHARGES))


def top_zips_alcohol_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Five driver ZIPs with most car crashes to which alcohol contributed by the recorded factors."""
    return N.top_zips_alcohol_factor(*_open(spark, folder, UNITS, FACTORS, PERSONS))


def collision_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Which body styles meet in crashes of two units, and how many people die in which of them."""
    return N.collision_partners(*_open(spark, folder, UNITS, PERSONS))


# ------------------------------------------------------ causes of deaths

def fatality_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How much airbag, alcohol, age, gender and role each change a person's odds of being killed."""
    return K.fatality_risk_factors(*_open(spark, folder, PERSONS))


def dangerous_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Offences, contributing factors and vehicle types that often come together, and how often that is fatal."""
    return K.dangerous_combinations(*_open(spark, folder, UNITS, CHARGES, FACTORS, PERSONS))


# ------------------------------------------------------- inputs and sinks

def dataset_load(spark: SparkSession, folder: str) -> DataFrame:
    """The six inputs bound by name, with their row counts."""
    return I.dataset_load(spark, dataset_paths(folder), fmt="parquet")


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each input has every column the reports read."""
    tables = open_tables(spark, folder, tuple(REQUIRED_COLUMNS))
    return I.required_columns_check(spark, tables)


def format_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The damages table read through the loader by its storage format."""
    return scan_format(spark, table_path(folder, DAMAGES), "parquet")


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Report 7 written as one headed CSV file to a fresh shared folder, and read back."""
    units, persons = _open(spark, folder, UNITS, PERSONS)
    report = R.top_ethnicity_per_body_style(units, persons)
    target = scratch_path(spark, "csv-sink")
    write_csv(report, target)
    return read_back(spark, report, target)


CSV_SINK_SQL = f"""
SELECT NULLIF(trim(VEH_BODY_STYL_ID), '') AS VEH_BODY_STYL_ID, NULLIF(trim(PRSN_ETHNICITY_ID), '') AS PRSN_ETHNICITY_ID
FROM ({R.TOP_ETHNICITY_PER_BODY_STYLE_SQL}) r
"""


# -------------------------------------------------------------- streaming

def _stream_source(folder: str, table: str) -> str:
    """A pattern for the table's own file or folder; a stream takes a single file only by a pattern."""
    return f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def male_fatality_count_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 maintained over the folder's person files read as a stream."""
    work = stream_path(spark, "male-fatality-stream", folder)
    persons = S.file_stream(spark, _stream_source(folder, PERSONS), list(_columns(spark, folder, PERSONS)))
    query = S.start(S.male_fatality_stream(persons), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return S.latest_batch(spark, f"{work}/out")


def makes_casualty_totals_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Per-make casualty totals maintained over the folder's unit files read as a stream."""
    work = stream_path(spark, "casualty-stream", folder)
    units = S.file_stream(spark, _stream_source(folder, UNITS), list(_columns(spark, folder, UNITS)))
    query = S.start(S.casualty_totals_stream(units), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return S.latest_batch(spark, f"{work}/out")


def licensed_hit_and_run_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4 maintained over unit and person files arriving as two streams."""
    work = stream_path(spark, "hit-and-run-stream", folder)
    units = S.file_stream(spark, _stream_source(folder, UNITS), list(_columns(spark, folder, UNITS)))
    persons = S.file_stream(spark, _stream_source(folder, PERSONS), list(_columns(spark, folder, PERSONS)))
    flags = S.licensed_hit_and_run_flags(units, persons)
    query = S.start(flags, f"{work}/out", f"{work}/checkpoint", mode="update", publish=S.publish_qualified(f"{work}/out"))
    query.awaitTermination()
    return S.qualified_count(spark, f"{work}/out")


def insured_severe_no_property_damage_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Report 9's crash list maintained over damage and unit files arriving as two streams."""
    work = stream_path(spark, "insured-severe-stream", folder)
    damages = S.file_stream(spark, _stream_source(folder, DAMAGES), list(_columns(spark, folder, DAMAGES)))
    units = S.file_stream(spark, _stream_source(folder, UNITS), list(_columns(spark, folder, UNITS)))
    flags = S.insured_severe_flags(damages, units)
    query = S.start(flags, f"{work}/out", f"{work}/checkpoint", mode="update", publish=S.publish_qualified(f"{work}/out"))
    query.awaitTermination()
    return S.qualified_crashes(spark, f"{work}/out")


def top_ethnicity_per_body_style_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Report 7 maintained over unit and person files arriving as two streams."""
    work = stream_path(spark, "ethnicity-pairs", folder)
    units = S.file_stream(spark, _stream_source(folder, UNITS), list(_columns(spark, folder, UNITS)))
    persons = S.file_stream(spark, _stream_source(folder, PERSONS), list(_columns(spark, folder, PERSONS)))
    changes = P.ethnicity_pair_changes(units, persons)
    query = S.start(changes, f"{work}/out", f"{work}/checkpoint", mode="update", publish=P.publish_pair_totals(f"{work}/out"))
    query.awaitTermination()
    return P.top_ethnicities(spark, f"{work}/out")


def _columns(spark: SparkSession, folder: str, table: str) -> tuple[str, ...]:
    """Column names of a stored table as stored now."""
    return tuple(open_tables(spark, folder, [table])[table].columns)

