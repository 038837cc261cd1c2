"""Column expressions for time, JSON, geometry and styling. All of them run in the JVM."""
