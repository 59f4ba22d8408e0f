"""Reports and audits that take DataFrames as input and return a DataFrame."""
