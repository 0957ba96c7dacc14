"""Operators: pure functions from staging DataFrames to result DataFrames."""
