"""Scalar expression builders. Each takes and returns Spark SQL strings, so they compose and run inside the JVM."""
