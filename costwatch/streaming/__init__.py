"""Structured Streaming jobs over arriving invoice rows."""
