"""Structured Streaming jobs over landed rental files."""
