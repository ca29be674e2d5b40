"""Structured Streaming loads over a bronze folder of landed snapshot files."""
