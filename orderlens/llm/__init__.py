"""Operators that turn raw text tables into training data for language models.

Every operator takes DataFrames and returns DataFrames. Input tables may have further
columns under any names; only the named ones are read.
"""
