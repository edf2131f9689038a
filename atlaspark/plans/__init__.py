"""Jobs: each reads the landed tables of a data folder and returns a DataFrame."""
