"""Reusable column expressions; all run inside the JVM."""
