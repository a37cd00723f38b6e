"""Column expressions for text, numbers, dates and coordinates, all evaluated inside the JVM."""
