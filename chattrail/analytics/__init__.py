"""Reports on parsed events and facts. Each takes DataFrames and returns a DataFrame."""
