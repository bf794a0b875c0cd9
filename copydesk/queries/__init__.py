"""Predefined queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

Queries that write tables accept a `store_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with equivalent DuckDB SQL, and the tests compare their results.
"""
