"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output accept an ``output_dir``. If it is omitted, they write to a temporary directory under
``spark.checkpoint.dir`` that exists for the lifetime of the Spark application.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching module's jobs.
"""
