"""Column expressions and small transformations that do not trigger Spark jobs."""
