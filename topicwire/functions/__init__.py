"""Column -> Column building blocks, all built from Spark's native expressions."""
