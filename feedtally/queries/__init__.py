"""Predefined jobs and reports over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a result can be expressed in SQL, the function is followed by a ``*_SQL`` constant with a DuckDB reference
query, written for clarity rather than scale. The tests compare each function's output with its reference query.
"""
