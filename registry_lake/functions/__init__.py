"""Column expressions that use only Spark built-ins, so they run in generated JVM code."""
