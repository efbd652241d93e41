"""Column expressions shared by many jobs; all JVM-side built-ins, no Python UDFs."""
