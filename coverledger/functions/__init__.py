"""Column expressions: parsers, join keys and display formats. All of them run in the JVM."""
