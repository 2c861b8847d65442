"""Road-collision reports on Spark.

Tables of people, vehicles (units), charges and damaged property, linked only
by ``CRASH_ID``, are turned into ten reports and the reusable operators behind
them.  Every report is a pure function from input DataFrames to one lazy
DataFrame; reading inputs and writing CSV folders are separate steps.

Modules:

* ``roadstats.tables``      table names, required columns, opening a dataset
* ``roadstats.settings``    session settings sized to the input
* ``roadstats.functions``   lenient parsing of numbers stored as text
* ``roadstats.operators``   top-k, rank slices, per-group leaders, group
                            absence, skew-safe joins, per-crash pair counts,
                            sketches
* ``roadstats.sources``     CSV and columnar readers, the CSV report sink
* ``roadstats.plans``       the ten reports, single-operator queries, the
                            batch runner and its resume
* ``roadstats.streaming``   reports kept current while input files arrive
* ``roadstats.jobs``        every query as ``(spark, folder) -> DataFrame``

``python -m roadstats`` runs the reports from a shell.
"""

__all__ = ["tables", "settings", "functions", "operators", "sources", "plans", "streaming", "jobs"]
