"""roadstat: Spark jobs for monthly road-safety indicator tables.

The package ingests published monthly tables (stacked over reporting
districts), cleans and merges them on a shared calendar, derives a bounded
accident rate, profiles the result and fits, evaluates and applies Spark ML
models.  Every job is a function from DataFrames to a DataFrame, so the same
code runs in a local session or on a cluster.

Layout:

* ``functions``  - column expressions (period parsing, count parsing, rates).
* ``sources``    - readers and writers (parquet tables, CSV, declared tables).
* ``operators``  - reusable DataFrame operators (merge, pivot, quantiles, ...).
* ``plans``      - the named jobs, composed from operators.
* ``streaming``  - incremental versions of jobs on Structured Streaming.
"""

__version__ = "0.1.0"
