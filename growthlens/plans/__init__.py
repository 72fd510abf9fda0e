"""Predefined queries: functions of `(spark, source)` that run operators and jobs on the tables in a directory.

Queries use default parameters. Those that write output do so under `spark.checkpoint.dir` unless
given a `target`. Where possible, each query has a matching `<NAME>_SQL` constant: the equivalent
DuckDB reference query that the tests compare the Spark result against.
"""
