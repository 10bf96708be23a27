"""Column expressions for text, dates, names and XML. All of them run in the JVM."""
