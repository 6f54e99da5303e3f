"""Structured Streaming versions of the report and of the load checks."""
