"""starweave: raw files to checked star schemas on Spark.

The package turns raw event logs, song metadata, traveller arrival records and
city temperature readings into fact and dimension tables, and reports on their
quality. Every job is a plain function over Spark DataFrames, so Catalyst plans
the work and the same code runs on a laptop or a large cluster.

Layout:

* ``sources``   - typed readers for the raw tables and the code-list text files.
* ``sinks``     - Parquet, partitioned Parquet and catalog-table writers.
* ``functions`` - Column expressions (time conversion, hashing, code handling).
* ``operators`` - reusable DataFrame operators (cleaning, lookups, profiling,
  quality checks, approximate aggregates).
* ``plans``     - the music and immigration models and their pipelines.
* ``streaming`` - incremental versions of the log and arrival jobs.
* ``schemas``   - declared schemas of the inputs and of the built tables.
* ``session``   - the settings the jobs are written for and the shared folder.
* ``cli``       - the command line for the pipelines (``python -m starweave``).
"""

__version__ = "0.1.0"
