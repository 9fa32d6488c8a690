"""Column expressions shared by the parsers, jobs and reports; all run inside the JVM."""
