"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

:mod:`shoptrail.queries.inputs` describes the input tables. Queries that write output use a temporary
workspace. Most modules have a companion ``*_sql`` module with reference implementations in plain
DuckDB SQL, which are not designed to scale; the tests compare the results of the two.
"""
