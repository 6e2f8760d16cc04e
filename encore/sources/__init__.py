"""Readers and loaders: input tables, raw files, JSON and CSV records, key-range reads."""
