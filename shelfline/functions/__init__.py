"""Column expressions for cleaning raw listing text. All of them run in the JVM."""
