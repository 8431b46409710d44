"""Occupancy and dwell-time analytics for vehicle storage lots, built on Spark DataFrames.

From the arrival, release and identification records of a lot, the package joins and
validates stays, splits each stay at its hold-code change, classifies it, expands it into
one row per vehicle per lot day with a running age, summarizes the days, and keeps a
date-partitioned daily age table current through idempotent, resumable backfills.

Subpackages:

* ``functions`` - column expressions: zero-date handling, code classification.
* ``sources``   - reading and conforming the source tables.
* ``operators`` - DataFrame -> DataFrame building blocks (stays, segments, rosters, ...).
* ``sinks``     - keyed upserts and per-date partition commits, to files or JDBC.
* ``plans``     - end-to-end jobs that take a data folder and return a DataFrame.
* ``streaming`` - the daily summary kept current from streamed arrival and release rows.
"""

__version__ = "0.1.0"
