"""Column expressions for the cleaning rules. All of them run inside the JVM."""
