"""Batch jobs that read stored inputs, validate their results and publish them atomically."""
