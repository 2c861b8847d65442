"""Structured Streaming versions of reports 1, 4, 6, 7 and 9."""

from roadstats.streaming.pairs import ethnicity_pair_changes, publish_pair_totals, top_ethnicities
from roadstats.streaming.reports import (
    casualty_totals_stream,
    crash_flags,
    file_stream,
    insured_severe_flags,
    latest_batch,
    licensed_hit_and_run_flags,
    male_fatality_stream,
    publish_batches,
    publish_qualified,
    qualified_count,
    qualified_crashes,
    start,
)

__all__ = [
    "casualty_totals_stream",
    "crash_flags",
    "ethnicity_pair_changes",
    "file_stream",
    "insured_severe_flags",
    "latest_batch",
    "licensed_hit_and_run_flags",
    "male_fatality_stream",
    "publish_batches",
    "publish_pair_totals",
    "publish_qualified",
    "qualified_count",
    "qualified_crashes",
    "start",
    "top_ethnicities",
]
