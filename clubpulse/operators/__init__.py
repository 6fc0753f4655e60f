"""Operators: pure functions from club tables to result DataFrames."""
