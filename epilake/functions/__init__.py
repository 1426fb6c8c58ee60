"""Column expressions for measures, location keys and dates. All run natively in the JVM."""
