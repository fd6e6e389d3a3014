"""Column expressions that run in the JVM and are independent of the session time zone."""
