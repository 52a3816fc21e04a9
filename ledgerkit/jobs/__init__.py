"""Runnable jobs: each takes ``(spark, base_dir)``, reads the warehouse tables stored as
``<base_dir>/<table>.parquet`` and returns the job's result as a DataFrame.

Where a job's result can be stated in SQL, its module carries that SQL as a constant
(DuckDB dialect, over views named like the tables) so tests can check the Spark plan
against an independent engine.
"""
