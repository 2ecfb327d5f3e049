"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also accept an `output_dir`, defaulting to a new directory under `spark.checkpoint.dir`.
Each `_sql` module contains the DuckDB SQL equivalents of the matching module's queries, used as a reference in tests.
"""
