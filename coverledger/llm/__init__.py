"""Operators that turn raw pages and documents into training data for language models.

Each operator takes and returns DataFrames. Operators that add columns preserve all input rows and columns, but
overwrite any input column with the same name as an output column. Operators that filter rows leave columns unchanged.
"""
