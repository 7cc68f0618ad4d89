"""Readers: raw log lines, flat event lines, the event store, dimensions, archives."""
