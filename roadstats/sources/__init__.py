"""Input readers and the report sink."""

from roadstats.sources.files import (
    MissingInputError,
    csv_scan,
    format_scan,
    load_dataset,
    load_table,
    table_row_counts,
    text_schema,
)
from roadstats.sources.sinks import csv_sink, read_back

__all__ = [
    "MissingInputError",
    "csv_scan",
    "csv_sink",
    "format_scan",
    "load_dataset",
    "load_table",
    "read_back",
    "table_row_counts",
    "text_schema",
]
