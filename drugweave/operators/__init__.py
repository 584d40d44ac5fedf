"""Shared DataFrame operations that are not built into Spark."""
