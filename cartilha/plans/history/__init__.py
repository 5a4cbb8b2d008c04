"""Incremental loads, corrections and point-in-time results."""
