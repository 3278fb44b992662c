"""Transformations on cells and long-format tables. Each takes DataFrames and returns a DataFrame."""
