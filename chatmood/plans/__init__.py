"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``sql`` directory contains DuckDB reference implementations of most of them, which the tests compare against.
"""
