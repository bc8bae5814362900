"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL where possible;
the tests compare their results.
"""
