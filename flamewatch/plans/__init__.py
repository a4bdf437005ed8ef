"""End-to-end jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables or models also take an ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Rerunning a job with the same ``output`` writes only the missing outputs.

Each ``<name>_sql`` module holds DuckDB reference queries used to test the jobs in ``<name>`` that
have exact results.
"""
