"""Input tables of the crash reports and where shared scratch data goes.

Every input column is nullable text: numbers, flags and codes are stored as
strings and parsed leniently where a report needs them (see
``roadstats.functions``).  ``CRASH_ID`` is the only link between tables and is
never unique, so joins inside a crash are many-to-many.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

PERSONS = "primary_person"
UNITS = "units"
CHARGES = "charges"
DAMAGES = "damages"
ENDORSEMENTS = "endorsements"
RESTRICTIONS = "restrictions"
FACTORS = "unit_factors"

# The six inputs of a report run, in the order they are bound.
INPUT_TABLES = (PERSONS, UNITS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

# Columns the reports read, per table; other columns may exist and are ignored.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    PERSONS: (
        "CRASH_ID",
        "PRSN_GNDR_ID",
        "DEATH_CNT",
        "PRSN_INJRY_SEV_ID",
        "PRSN_AIRBAG_ID",
        "DRVR_LIC_TYPE_ID",
        "DRVR_LIC_STATE_ID",
        "PRSN_ETHNICITY_ID",
        "PRSN_ALC_RSLT_ID",
        "DRVR_ZIP",
    ),
    UNITS: (
        "CRASH_ID",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "VEH_COLOR_ID",
        "VEH_HNR_FL",
        "TOT_INJRY_CNT",
        "DEATH_CNT",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
        "FIN_RESP_TYPE_ID",
    ),
    CHARGES: ("CRASH_ID", "CHARGE"),
    DAMAGES: ("CRASH_ID", "DAMAGED_PROPERTY"),
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a dataset folder (``<folder>/<name>.<fmt>``)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def dataset_paths(folder: str, names: Iterable[str] = INPUT_TABLES, fmt: str = "parquet") -> dict[str, str]:
    """Name-to-location mapping for tables stored side by side in one folder."""
    return {name: table_path(folder, name, fmt) for name in names}


def open_tables(spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Open only the named tables of a dataset folder, lazily."""
    from roadstats.sources.files import load_table

    return {name: load_table(spark, table_path(folder, name, fmt), fmt=fmt, table=name) for name in names}


def missing_columns(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Required columns absent from each given table (exact, case-sensitive names)."""
    out: dict[str, list[str]] = {}
    for name, df in tables.items():
        present = set(df.columns)
        lacking = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in present]
        if lacking:
            out[name] = lacking
    return out


def check_required_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise before any report runs when a table lacks a column the reports read."""
    lacking = missing_columns(tables)
    if lacking:
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in sorted(lacking.items()))
        raise ValueError(f"input tables lack required columns: {detail}")


def runs_locally(master: str) -> bool:
    """Whether Spark runs in this one process, where local folders are shared by nature."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when neither is set does it fall back to a folder in
    the SQL warehouse directory, the session's other shared location, and
    make that the checkpoint directory; jobs never write to a machine-local
    temporary folder, because executors and restarted drivers must all see
    what is written there.  On a cluster whose warehouse is a local folder,
    it raises instead.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not runs_locally(spark.sparkContext.master) and re.match(r"file:|/", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/roadstats-checkpoints")
        location = spark.sparkContext.getCheckpointDir()
    return location.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/roadstats-{purpose}-{uuid.uuid4().hex}"


def stream_path(spark: SparkSession, purpose: str, folder: str) -> str:
    """Where a stream over the tables of ``folder`` keeps its progress and results.

    The place is the same for every call, so a restarted job goes on where it
    stopped.  It lies under ``spark.roadstats.streams.dir`` or, without that
    setting, in the shared folder.
    """
    location = spark.conf.get("spark.roadstats.streams.dir", None) or f"{shared_dir(spark)}/roadstats-streams"
    return f"{location.rstrip('/')}/{purpose}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def output_root(spark: SparkSession) -> str:
    """Root folder for report output: ``spark.roadstats.output.dir`` if set, else a fresh shared folder."""
    location = spark.conf.get("spark.roadstats.output.dir", None)
    return location.rstrip("/") if location else scratch_path(spark, "reports")
