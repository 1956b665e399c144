"""ledgerloom: a PySpark library for daily trade-warehouse loads.

The package expresses the set-based steps of a warehouse load as
DataFrame-in, DataFrame-out functions that Catalyst plans and Spark executes:

* ``sources``   reading tables, conforming landing schemas, writing snapshots;
* ``functions`` column expressions (code comparison, casts, clocks, audit stamps);
* ``operators`` reusable relational building blocks (updates, deletes, lookups,
  hierarchy push-down, history rollback, dense ids, data gates);
* ``plans``     the load's jobs and the reports built on them, each a function of
  ``(spark, data_dir)`` that returns a DataFrame;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
