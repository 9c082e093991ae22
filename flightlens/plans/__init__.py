"""Predefined queries over a directory of stored tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. A
``<NAME>_SQL`` constant next to a function holds the equivalent DuckDB query, written for
clarity rather than speed; the tests compare the two results.
"""
