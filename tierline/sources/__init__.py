"""Readers and writers: declared schemas, table scans and the sinks jobs publish with."""
