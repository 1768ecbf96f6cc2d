"""Column expressions built from Spark's own functions; none of them runs Python per row."""
