"""Column expressions and window specifications that use only built-in Spark functions."""
