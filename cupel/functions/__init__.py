"""Column expressions for dates, text and CSV records. All of them run in the JVM."""
