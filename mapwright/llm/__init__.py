"""Operators that turn a text corpus into training data for language models.

Each module implements one operator over DataFrames or Columns, and ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
