"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that run a job use a new workspace in shared scratch storage, so they do not modify inputs or leave
files behind. The `*_sql` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
