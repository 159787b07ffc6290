"""Column-level rules applied to whole columns inside Spark expressions."""
