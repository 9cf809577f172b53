"""Reports over the stored tables. Each report is a function that takes DataFrames and returns a DataFrame."""
