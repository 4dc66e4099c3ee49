"""Scalar Column expressions used inside the jobs; all run JVM-side."""
