"""Query plans: the ten reports, single-operator queries over the tables, and report runs.

* ``reports``      the ten reports and the rankings behind report 10
* ``rows``         projections, derived columns and filters
* ``aggregates``   counts, sums, distinct keys, rankings, cross-tabs, group tests
* ``crash_joins``  joins through ``CRASH_ID``, fan-out per crash, approximate counts
* ``vehicles``     person matched to own unit or charge: vehicle-level reports 3 and 4,
                   speeding charges by state, hit-and-runs by licence condition
* ``quality``      exact-match misses, repeated rows, crashes with the largest fan-out
* ``inputs``       binding inputs, row counts and required-column checks
* ``batch``        writing report folders: all, one by number, or resuming a run
"""
