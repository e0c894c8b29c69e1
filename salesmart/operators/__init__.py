"""DataFrame operators of the warehouse: pure functions from DataFrames to a DataFrame."""
