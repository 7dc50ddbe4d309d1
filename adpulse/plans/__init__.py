"""Batch reports. Each job takes (spark, tables_dir, **params) and returns a DataFrame.

Modules keep beside each job the DuckDB SQL that states the same result over the raw tables
(registered as views under their table names); the test suite compares the two.
"""
