"""Column expressions built from Spark's built-in functions; none of them runs Python per row."""
