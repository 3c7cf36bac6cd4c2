"""Jobs: each reads the input tables of a data folder and returns the result as a DataFrame."""
