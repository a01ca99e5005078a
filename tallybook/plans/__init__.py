"""Predefined queries over a dataset directory, each a function of `(spark, data_dir)`.

A dataset directory holds the tables in `tallybook.schemas.TABLES` as `<name>.parquet`. Plans never
modify it: those that run a job write to a new store under `spark.checkpoint.dir` and return the
job's output. Each plan module has a matching `*_sql` module with the equivalent DuckDB SQL queries.
"""
