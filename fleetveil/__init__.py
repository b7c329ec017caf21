"""fleetveil: policy-driven anonymisation of vehicle sensor data on Spark.

Readings, camera frames and owner commands are plain DataFrames.  Each
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations; Arrow-batched Python is used
only for pixel work and the one true recurrence (the speed walk).

Sub-packages:

* ``functions``  - Column expressions (geometry, rounding, repeatable noise).
* ``sources``    - parsing of raw messages, commands, catalogs, drive folders
                   and logs into typed tables, with reject tables.
* ``operators``  - policy control and evaluation, speed and location
                   anonymisation, frame techniques, joins, ordered scans.
* ``sinks``      - message publishing and table writers.
* ``plans``      - end-to-end batch jobs and reports.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
