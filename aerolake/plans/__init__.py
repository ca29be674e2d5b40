"""Pipelines and per-query jobs composed from the operators, sources and sinks."""
