"""Jobs and named queries: each reads its input tables from a folder and returns a DataFrame."""
