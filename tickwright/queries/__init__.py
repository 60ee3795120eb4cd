"""Predefined queries over a folder of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job write to new tables under `spark.checkpoint.dir` and return the results read back from them.
A `NAME_SQL` constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
