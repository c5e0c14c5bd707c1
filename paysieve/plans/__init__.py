"""Predefined jobs. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Jobs that write data also take an ``output`` folder, which defaults to a folder under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
