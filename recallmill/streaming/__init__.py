"""Structured Streaming jobs that keep tables current as pages, records and updates arrive."""
