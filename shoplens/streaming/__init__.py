"""Structured Streaming jobs, whose totals are kept in Spark's state."""
