"""Reusable DataFrame operators.

Each operator is a function from DataFrames to a DataFrame, expressed with
Spark's own relational operators so that Catalyst can prune, push down and
pick join strategies, and so that aggregations combine map-side before any
shuffle (which keeps a hot key from landing whole in one task).
"""
