"""Column expressions that use only Spark built-in functions, so rows stay in the JVM."""
