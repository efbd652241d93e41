"""fleetflow: Spark analytics for fleets of shared trolleys scanned at pickup and dropoff.

The library is a set of plain functions from DataFrames to DataFrames, grouped as:

* ``sources``   typed table reads, the merged scan log, raw payload parsing and exports
* ``functions`` column expressions shared by many reports (local time, rounding, bands)
* ``operators`` reusable relational building blocks (as-of matching, id assignment,
  data-quality checks, role rules, prefix sums)
* ``plans``     the reports and jobs themselves
* ``streaming`` Structured Streaming forms of the event-driven jobs

``fleetflow.jobs`` exposes every job as ``job(spark, tables_dir, **params)``.
"""

__all__ = ["jobs"]
