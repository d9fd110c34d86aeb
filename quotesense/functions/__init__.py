"""Reusable column expressions, all JVM-side built-ins."""
