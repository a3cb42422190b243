"""Relational operators over review DataFrames."""
