"""Operators that prepare text for language-model training, each working on a DataFrame."""
