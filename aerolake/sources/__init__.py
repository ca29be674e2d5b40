"""Readers: named tables, landed snapshot files, registry lines, fuel documents, listings."""
