"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job also accept a table store directory to write to, which defaults to a new
directory under the session's shared folder. Each module has a companion `<module>_sql` module with
equivalent DuckDB SQL, which the tests use to compute the expected results.
"""
