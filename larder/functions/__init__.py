"""Column expressions used by the warehouse jobs; all run inside the JVM."""
