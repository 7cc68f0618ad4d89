"""Structured Streaming jobs over an inbox folder of beacon-line files."""
