"""Column expressions built from Spark's native functions, so they stay in generated code."""
