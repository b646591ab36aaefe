"""Table-in, table-out jobs. Each function takes DataFrames and returns a DataFrame."""
