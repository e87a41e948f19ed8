"""Named queries over a directory of Parquet tables; each is a function of `(spark, data_dir)`.

The `*_sql` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
