"""DataFrame operators: each takes DataFrames and returns a DataFrame, independent of input and output paths."""
