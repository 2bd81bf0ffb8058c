"""Jobs, organized by domain.

In each domain package, `queries` holds `(spark, data_dir)` entry points that run a job on a data
directory and write any output to a new directory under `spark.checkpoint.dir`. Its sibling modules
implement the jobs, which take DataFrames and output paths. `sql` defines the DuckDB reference
queries that tests compare results against.
"""
