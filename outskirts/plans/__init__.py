"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that also write files accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. If a job can be expressed in SQL, an adjacent ``*_SQL`` constant holds the
equivalent DuckDB query, and the tests verify that both produce the same result.
"""
