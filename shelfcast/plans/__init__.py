"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``*_sql`` module next to a job module holds the equivalent DuckDB
queries, and the tests check that both produce the same results.
"""
