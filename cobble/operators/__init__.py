"""Reusable DataFrame operators. Each takes and returns DataFrames, with column
names as parameters, and is composed from built-in Spark operations."""
