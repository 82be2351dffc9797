"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write use a scratch workspace; call the underlying job to persist the output tables.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds a DuckDB
reference implementation, written for clarity rather than speed. The tests compare the two.
"""
