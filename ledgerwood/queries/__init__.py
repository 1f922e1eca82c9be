"""Jobs and reports exposed as functions that take a SparkSession and a data folder.

The data folder holds the input tables as NAME.parquet and is treated as read-only. Jobs write to a
scratch folder under `spark.checkpoint.dir`, and the returned DataFrame is valid for the lifetime of
the application. To keep a job's outputs, call it through `ledgerwood.plans` with your own paths.

Modules ending in `_sql` provide equivalent DuckDB SQL queries that the tests use as a reference.
"""
