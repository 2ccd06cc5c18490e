"""Column expression helpers that take and return columns and are evaluated entirely in the JVM."""
