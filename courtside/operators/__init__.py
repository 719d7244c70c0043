"""DataFrame operators: each takes DataFrames and settings and returns a lazy DataFrame."""
