"""Column expression builders. Each takes and returns Spark SQL expression strings, so they can be composed."""
