"""Reusable DataFrame operators. Each takes and returns DataFrames (or builds Columns)
and leaves physical planning to Catalyst."""
