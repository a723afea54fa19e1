"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables also take ``output_dir``, which defaults to a new directory in the shared
workspace. The ``*_sql`` modules provide equivalent DuckDB SQL reference queries for the tests.
"""
