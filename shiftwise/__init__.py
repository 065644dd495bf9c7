"""shiftwise: roster analytics and data-quality jobs on Spark DataFrames.

The library answers analyst questions about a staff roster (staff, shifts and
their feeds), profiles the tables for defects, loads new batches under the
declared constraints, and cleans the data. Every job is a DataFrame plan that
Catalyst optimises; no table rows pass through Spark's driver.

Packages:

* ``sources``   - declared schemas, table loading and a run-scoped table store.
* ``functions`` - Column expressions shared by the jobs (text, clock, numbers).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, gates, checks,
  cleaning, identity resolution, interval overlap).
* ``plans``     - the named jobs, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming ingest of the shift export feed.
"""

__version__ = "0.1.0"
