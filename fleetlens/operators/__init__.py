"""DataFrame operators: each takes a DataFrame and keyword parameters and returns a DataFrame."""
