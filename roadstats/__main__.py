"""Command-line entry point for report runs.

    python -m roadstats --input primary_person=hdfs:///crashes/persons \\
        --input units=hdfs:///crashes/units ... --output hdfs:///reports [--report N | --resume] [--format csv] [--[no-]cache-inputs]

or ``spark-submit --py-files roadstats.zip roadstats/__main__.py ...`` on a
cluster; the session comes from the submitting environment.

Without ``--report`` all ten reports run in order; ``--resume`` finishes an
interrupted run under the same output root.  The summary (report number and
rows written) is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadstats.plans import batch


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roadstats", description="Run the crash reports.")
    parser.add_argument("--input", action="append", default=[], metavar="NAME=LOCATION",
                        help="location of one input table; repeat for each table")
    parser.add_argument("--output", required=True, help="root folder; report N goes to <root>/N")
    parser.add_argument("--format", default="csv", help="input format (csv, parquet, orc, ...)")
    parser.add_argument("--cache-inputs", action=argparse.BooleanOptionalAction, default=None,
                        help="parse each input once for a full or resumed run (default: on for CSV inputs)")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--report", help="run only this report, 1 to 10")
    mode.add_argument("--resume", action="store_true", help="finish an interrupted run")
    args = parser.parse_args(argv)
    locations = {}
    for item in args.input:
        name, sep, location = item.partition("=")
        if not sep or not name or not location:
            parser.error(f"--input expects NAME=LOCATION, got {item!r}")
        locations[name] = location
    args.locations = locations
    if args.report is not None:
        args.report = batch.report_number(args.report)
    return args


def main(argv: list[str], spark: SparkSession | None = None) -> list[tuple[int, int]]:
    """Run the requested reports and return (report, rows written) pairs."""
    args = parse_args(argv)
    session = spark or SparkSession.builder.appName("roadstats").getOrCreate()
    if args.report is not None:
        summary = batch.run_report(session, args.report, args.locations, args.output, fmt=args.format)
    elif args.resume:
        summary = batch.resume_reports(session, args.locations, args.output, fmt=args.format,
                                       cache_inputs=args.cache_inputs)
    else:
        summary = batch.run_reports(session, args.locations, args.output, fmt=args.format,
                                    cache_inputs=args.cache_inputs)
    rows = sorted((r.REPORT, r.ROWS) for r in summary.collect())
    for number, count in rows:
        print(f"report {number}: {count} rows")
    return rows


if __name__ == "__main__":
    main(sys.argv[1:])
