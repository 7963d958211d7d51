"""Column expressions shared across jobs. All of them run inside the JVM."""
