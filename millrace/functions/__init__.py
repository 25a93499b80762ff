"""Column-to-Column helpers built from Spark's built-in expressions."""
