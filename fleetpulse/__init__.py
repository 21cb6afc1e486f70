"""fleetpulse: fleet-operations reporting as lazy Spark DataFrame jobs.

The library turns raw worksheet exports of a ride-hailing fleet (one tab per
city yard, cells as text) into typed rider-day facts, and the facts into
fleet and city KPIs, day-over-day changes, seven-day earnings trends and
rule-based diagnoses with recommended actions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, and the report date is a column: one plan computes a
single day's report or a whole backfill.

Subpackages:

* ``functions``  column expressions (rounding, parsing, formatting)
* ``sources``    table readers, tab routing and header repair
* ``operators``  cleaning, KPIs, trends, diagnoses, presentation tables
* ``plans``      composed jobs taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the cleaning and KPI jobs
"""

__version__ = "0.1.0"
