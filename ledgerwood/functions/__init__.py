"""Column expressions that run in the JVM and don't trigger Spark jobs."""
