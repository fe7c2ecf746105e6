"""Prebuilt jobs over a directory of raw tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write data also take `lake_root`, which defaults to a new lake in the cluster's shared
directory. A lake ingests each `batch` name only once, so retries are idempotent and new data needs a
new name. A `.sql` file next to a job holds the equivalent DuckDB query, and the tests compare results.
"""
