"""Data mart jobs, with one package per subject area.

In each package, ``queries`` contains the entry points, which take a session and a source directory and
return a DataFrame. ``sql`` contains the equivalent DuckDB queries, which the tests use as a reference.
"""
