"""Column expressions and aggregates. All of them run in the JVM."""
