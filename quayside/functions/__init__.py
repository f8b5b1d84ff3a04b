"""Column expressions. All use built-in Spark functions and tolerate malformed text by default."""
