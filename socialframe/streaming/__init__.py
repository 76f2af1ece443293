"""Structured Streaming jobs over the access log and landed raw files."""
