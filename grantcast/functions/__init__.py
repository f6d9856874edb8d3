"""Column expressions that run inside the JVM, and the Arrow helpers used within tasks."""
