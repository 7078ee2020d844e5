"""Analytical queries. Each takes a `Register` and returns a DataFrame without publishing any output.

The `sql` folder contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
