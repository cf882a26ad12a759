"""The analyses: each function takes input DataFrames and returns the report."""
