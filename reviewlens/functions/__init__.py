"""Column-level helpers. Everything here builds native Spark expressions."""
