"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of Parquet input tables.

Queries that write data use a new scratch directory and return the result read back from it, so they
never modify their input. The ``*_SQL`` constant next to a query is its reference implementation in
DuckDB SQL, and the tests compare the two results.
"""
