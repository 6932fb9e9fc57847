"""Structured Streaming jobs over arriving run-log events and raw log lines."""
