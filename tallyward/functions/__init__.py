"""Scalar expression helpers. Each takes and returns Spark SQL expression strings, so they can be composed."""
