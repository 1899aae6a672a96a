"""Column expressions using only built-in Spark functions, independent of the session time zone."""
