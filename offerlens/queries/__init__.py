"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also write tables or files accept an `output` folder, which defaults to a new folder
under `spark.checkpoint.dir`. Each query module has a matching `*_sql` module with reference
implementations in plain DuckDB SQL, and the tests check that both return the same results.
"""
